-- Readings of which no version is valid, with the cells that hold no value in the newest one.
WITH typed AS (
    SELECT reading_id, source_file, client, sheet_row, delivered_at,
        CASE WHEN regexp_full_match(trim(ts), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?')
             THEN try_cast(replace(trim(ts), 'T', ' ') AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(trim(pressure), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(pressure) AS DOUBLE)
             WHEN trim(pressure) = 'NaN' THEN 'NaN'::DOUBLE END AS pressure,
        CASE WHEN regexp_full_match(trim(temperature), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(temperature) AS DOUBLE)
             WHEN trim(temperature) = 'NaN' THEN 'NaN'::DOUBLE END AS temperature,
        CASE WHEN regexp_full_match(trim(volume), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(trim(volume) AS DOUBLE)
             WHEN trim(volume) = 'NaN' THEN 'NaN'::DOUBLE END AS volume
    FROM meter_readings
),
marked AS (
    SELECT regexp_replace(source_file, '_resend\.xlsx$', '.xlsx') AS file, client, sheet_row, reading_id, delivered_at,
        concat_ws(',', CASE WHEN ts IS NULL THEN 'ts' END,
            CASE WHEN pressure IS NULL OR isnan(pressure) THEN 'pressure' END,
            CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'temperature' END,
            CASE WHEN volume IS NULL OR isnan(volume) THEN 'volume' END) AS reasons
    FROM typed
)
SELECT file, client, sheet_row, reading_id, delivered_at, reasons, COUNT(*) OVER w AS versions
FROM marked
WINDOW w AS (PARTITION BY file, client, sheet_row)
QUALIFY COUNT(*) FILTER (reasons = '') OVER w = 0
    AND ROW_NUMBER() OVER (PARTITION BY file, client, sheet_row ORDER BY delivered_at DESC, reading_id DESC) = 1
