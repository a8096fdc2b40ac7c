-- Monthly share of band-flagged readings per client, with holiday readings.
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
),
valid AS (
    SELECT reading_id, source_file, client, ts, pressure, temperature, volume
    FROM typed
    WHERE client IS NOT NULL AND ts IS NOT NULL
      AND pressure IS NOT NULL AND NOT isnan(pressure)
      AND temperature IS NOT NULL AND NOT isnan(temperature)
      AND volume IS NOT NULL AND NOT isnan(volume)
),
bands AS (
    SELECT client,
        quantile_cont(volume, 0.1) FILTER (WHERE volume IS NOT NULL AND NOT isnan(volume)) AS p10,
        quantile_cont(volume, 0.9) FILTER (WHERE volume IS NOT NULL AND NOT isnan(volume)) AS p90
    FROM typed
    GROUP BY client
),
labelled AS (
    SELECT v.*, b.p10, b.p90,
        CASE WHEN v.volume < b.p10 OR v.volume > b.p90 THEN 1 ELSE 0 END AS anomaly_flag
    FROM valid v LEFT JOIN bands b ON v.client = b.client
),
years AS (
    SELECT DISTINCT CAST(year(ts) AS INTEGER) AS y FROM valid
),
easter AS (
    SELECT y,
        (19 * (y % 19) + y // 100 - (y // 100) // 4 - ((y // 100) - ((y // 100) + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * ((y // 100) % 4) + 2 * ((y % 100) // 4)
            - (19 * (y % 19) + y // 100 - (y // 100) // 4 - ((y // 100) - ((y // 100) + 8) // 25 + 1) // 3 + 15) % 30
            - (y % 100) % 4) % 7 AS l
    FROM years
),
easter_sunday AS (
    SELECT y, make_date(y, CAST(((h + l - 7 * (((y % 19) + 11 * h + 22 * l) // 451) + 114) // 31) AS INTEGER),
                         CAST(((h + l - 7 * (((y % 19) + 11 * h + 22 * l) // 451) + 114) % 31) + 1 AS INTEGER)) AS d
    FROM easter
),
fixed(m, dd, since) AS (
    VALUES (1, 1, 0), (5, 1, 0), (6, 29, 0), (7, 28, 0), (7, 29, 0), (8, 30, 0), (10, 8, 0), (11, 1, 0),
           (12, 8, 0), (12, 25, 0), (8, 6, 2022), (12, 9, 2022)
),
calendar AS (
    SELECT DISTINCT holiday_date, CAST(year(holiday_date) AS INTEGER) AS year FROM (
        SELECT make_date(y, m, dd) AS holiday_date FROM years, fixed WHERE y >= since
        UNION ALL SELECT d FROM easter_sunday
        UNION ALL SELECT CAST(d - INTERVAL 2 DAY AS DATE) FROM easter_sunday
        UNION ALL SELECT CAST(d - INTERVAL 3 DAY AS DATE) FROM easter_sunday
    )
)
SELECT client, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    COUNT(*) AS readings, SUM(anomaly_flag)::BIGINT AS anomalous,
    COUNT(*) FILTER (WHERE CAST(ts AS DATE) IN (SELECT holiday_date FROM calendar)) AS holiday_readings,
    SUM(anomaly_flag) / COUNT(*) AS rate
FROM labelled GROUP BY client, year(ts), month(ts)
