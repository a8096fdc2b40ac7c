-- Measure cell texts to doubles; 'NaN' gives NaN, any other non-number NULL.
WITH typed AS (
    SELECT reading_id, source_file, client,
        CASE WHEN regexp_full_match(trim(ts), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?')
             THEN try_cast(replace(trim(ts), 'T', ' ') AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(trim(pressure), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(pressure) AS DOUBLE)
             WHEN trim(pressure) = 'NaN' THEN 'NaN'::DOUBLE END AS pressure,
        CASE WHEN regexp_full_match(trim(temperature), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(temperature) AS DOUBLE)
             WHEN trim(temperature) = 'NaN' THEN 'NaN'::DOUBLE END AS temperature,
        CASE WHEN regexp_full_match(trim(volume), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(volume) AS DOUBLE)
             WHEN trim(volume) = 'NaN' THEN 'NaN'::DOUBLE END AS volume
    FROM meter_readings
)
SELECT reading_id, pressure, temperature, volume FROM typed
