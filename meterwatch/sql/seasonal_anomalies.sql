-- Volumes further from their slot (weekday and hour of a client) than five times the client's median distance.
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
slots AS (SELECT reading_id, client, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, volume FROM valid),
usual AS (SELECT client, weekday, hour, median(volume) AS usual_volume FROM slots GROUP BY ALL HAVING COUNT(*) >= 5),
judged AS (SELECT slots.*, usual_volume, abs(volume - usual_volume) AS away FROM slots LEFT JOIN usual USING (client, weekday, hour)),
spreads AS (SELECT client, median(away) AS spread FROM judged WHERE away IS NOT NULL GROUP BY client)
SELECT reading_id, weekday, hour, usual_volume, CASE WHEN away IS NOT NULL THEN spread END AS spread,
    CASE WHEN away IS NOT NULL THEN (away > 5 * spread)::INT END AS anomaly_flag
FROM judged LEFT JOIN spreads USING (client)
