-- Z-scored client profiles with the population scaler repeated on each row.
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
profiles AS (
    SELECT client, AVG(pressure) AS p, AVG(temperature) AS t, AVG(volume) AS v FROM valid GROUP BY client
),
scaler AS (
    SELECT AVG(p) AS mp, CASE WHEN stddev_pop(p) = 0 THEN 1 ELSE stddev_pop(p) END AS sp,
           AVG(t) AS mt, CASE WHEN stddev_pop(t) = 0 THEN 1 ELSE stddev_pop(t) END AS st,
           AVG(v) AS mv, CASE WHEN stddev_pop(v) = 0 THEN 1 ELSE stddev_pop(v) END AS sv
    FROM profiles
)
SELECT client, (p - mp) / sp AS z_pressure, (t - mt) / st AS z_temperature, (v - mv) / sv AS z_volume,
    mp AS mean_pressure, sp AS scale_pressure, mt AS mean_temperature, st AS scale_temperature,
    mv AS mean_volume, sv AS scale_volume
FROM profiles, scaler
