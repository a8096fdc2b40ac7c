-- Client volume band label of each valid reading.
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
)
SELECT reading_id, client, volume, p10, p90,
    CASE WHEN anomaly_flag = 1 THEN 'Anómalo' ELSE 'Normal' END AS anomaly_label,
    CAST(anomaly_flag AS INTEGER) AS anomaly_flag
FROM labelled
