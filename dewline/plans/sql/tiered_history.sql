-- uses: all_measurements as measured, device_hours
WITH hours AS (
    SELECT *, true AS is_stored FROM measurements_hourly
    UNION ALL BY NAME
    SELECT *, false AS is_stored
    FROM device_hours ANTI JOIN measurements_hourly USING (ts_hour, device_fk)
)
SELECT device_fk, ts_hour::DATE AS day, count(*) FILTER (is_stored) AS stored_hours,
    count(*) FILTER (NOT is_stored) AS raw_hours, sum(sample_count)::BIGINT AS samples,
    min(temperature_min) AS temperature_min, max(temperature_max) AS temperature_max,
    avg(temperature) AS temperature_mean
FROM hours
GROUP BY ALL
