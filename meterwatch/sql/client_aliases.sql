-- Client texts equal to a more frequent one but for case, white space and Unicode form.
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
valid AS (
    SELECT regexp_replace(source_file, '_resend\.xlsx$', '.xlsx') AS file, client, sheet_row, reading_id, ts, pressure, temperature, volume, delivered_at
    FROM typed
    WHERE client IS NOT NULL AND ts IS NOT NULL
      AND pressure IS NOT NULL AND NOT isnan(pressure)
      AND temperature IS NOT NULL AND NOT isnan(temperature)
      AND volume IS NOT NULL AND NOT isnan(volume)
),
names AS (
    SELECT client, COUNT(*) AS readings, trim(regexp_replace(lower(nfc_normalize(client)), '[\s\p{Z}]+', ' ', 'g')) AS name
    FROM meter_readings GROUP BY client
),
aliases AS (
    SELECT client, FIRST_VALUE(client) OVER (PARTITION BY name ORDER BY readings DESC, client) AS main_client, readings
    FROM names QUALIFY client != main_client
)
SELECT client, main_client, readings,
    (SELECT COUNT(DISTINCT a.ts) FROM valid a JOIN valid b ON a.ts = b.ts WHERE a.client = aliases.client AND b.client = aliases.main_client) AS shared_times
FROM aliases
