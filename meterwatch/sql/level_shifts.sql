-- Days on which the mean of 14 daily medians differs from that of the 14 before by more than 0.3 of the larger one.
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
series AS (SELECT client, ts::DATE AS day, median(volume) AS level FROM valid GROUP BY ALL),
means AS (
    SELECT client, day,
        CASE WHEN COUNT(*) OVER b = 14 THEN AVG(level) OVER b END AS volume_before,
        CASE WHEN COUNT(*) OVER a = 14 THEN AVG(level) OVER a END AS volume_after
    FROM series
    WINDOW b AS (PARTITION BY client ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
           a AS (PARTITION BY client ORDER BY day ROWS BETWEEN CURRENT ROW AND 13 FOLLOWING)
),
ways AS (
    SELECT *, CASE WHEN abs(volume_after - volume_before) > 0.3 * greatest(abs(volume_before), abs(volume_after))
                   THEN sign(volume_after - volume_before) ELSE 0 END AS way,
        ROW_NUMBER() OVER (PARTITION BY client ORDER BY day) AS place
    FROM means
),
runs AS (SELECT *, place - ROW_NUMBER() OVER (PARTITION BY client, way ORDER BY day) AS run FROM ways)
SELECT client, day AS shift_date, volume_before, volume_after FROM runs WHERE way != 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY client, way, run ORDER BY abs(volume_after - volume_before) DESC, day) = 1
