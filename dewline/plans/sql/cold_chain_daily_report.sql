-- uses: placed_measurements
WITH days AS (
    SELECT *, DATE '2025-03-03' + unnest(range(7))::INT AS day
    FROM tag_placements
    WHERE coalesce(temperature_low, temperature_high) IS NOT NULL
), temperatures AS (
    SELECT DISTINCT device_id, ts::DATE AS day, ts, temperature FROM placed_measurements
)
SELECT device_id, day, count(temperature) AS readings, min(temperature) AS temperature_min,
    max(temperature) AS temperature_max, avg(temperature) AS temperature_mean,
    count(*) FILTER (temperature < temperature_low) AS too_cold,
    count(*) FILTER (temperature > temperature_high) AS too_warm,
    CASE WHEN readings = 0 THEN 'no_data' WHEN too_cold > 0 OR too_warm > 0 THEN 'breach'
        ELSE 'ok' END AS verdict
FROM days LEFT JOIN temperatures USING (device_id, day)
GROUP BY device_id, day
