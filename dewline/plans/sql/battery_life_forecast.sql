-- uses: placed_measurements
WITH points AS (
    SELECT device_id, battery_voltage::DOUBLE AS volts,
        (epoch_ms(ts) - epoch_ms(TIMESTAMPTZ '2025-03-10 12:30:00+00')) / 86400000 AS days
    FROM placed_measurements
    WHERE volts IS NOT NULL AND days >= -30 AND days < 0
)
SELECT device_id, count(*) AS samples,
    if(min(volts) = max(volts), 0, regr_slope(volts, days)) AS volts_per_day,
    if(min(volts) = max(volts), min(volts), regr_intercept(volts, days)) AS voltage_now,
    CASE WHEN voltage_now <= 2 THEN 0
        WHEN volts_per_day < 0 THEN (2 - voltage_now) / volts_per_day END AS days_left
FROM points
GROUP BY device_id
HAVING samples >= 10 AND round((max(days) - min(days)) * 86400000) >= 86400000
