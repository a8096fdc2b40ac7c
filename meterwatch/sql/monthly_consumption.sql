-- Flow times hours per client and month; a flow holds until the next reading, for two hours at most.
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
flows AS (SELECT client, ts, arg_max(volume, (delivered_at, reading_id)) AS flow FROM valid GROUP BY client, ts),
held AS (
    SELECT client, flow, ts AS starts,
        least(coalesce(LEAD(ts) OVER (PARTITION BY client ORDER BY ts), ts + INTERVAL 2 HOUR), ts + INTERVAL 2 HOUR) AS ends
    FROM flows
),
parts AS (
    SELECT client, flow, date_trunc('month', starts) AS month, starts, least(ends, date_trunc('month', starts) + INTERVAL 1 MONTH) AS ends FROM held
    UNION ALL
    SELECT client, flow, date_trunc('month', ends), date_trunc('month', ends)::TIMESTAMP, ends FROM held
    WHERE date_trunc('month', ends) > starts AND ends > date_trunc('month', ends)::TIMESTAMP
)
SELECT client, year(month)::INT AS year, month(month)::INT AS month,
    SUM(flow * (epoch_us(ends) - epoch_us(starts)) / 3.6e9) AS consumption,
    SUM(epoch_us(ends) - epoch_us(starts)) / 3.6e9 AS covered_hours,
    SUM(epoch_us(ends) - epoch_us(starts)) / 3.6e9 / (24 * day(last_day(month))) AS coverage
FROM parts GROUP BY client, parts.month
