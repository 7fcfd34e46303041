-- uses: placed_measurements, humidity_metrics
WITH held AS (
    SELECT device_fk, ts, vapor_pressure_deficit AS kpa,
        lead(ts, 1, ts) OVER (PARTITION BY device_fk ORDER BY ts, id) AS next_ts
    FROM placed_measurements JOIN humidity_metrics USING (id)
    WHERE placement = 'greenhouse' AND kpa IS NOT NULL
)
SELECT device_fk, ts::DATE AS day,
    CASE WHEN kpa > 1.6 THEN 'water_stress' WHEN kpa > 1.2 THEN 'high' WHEN kpa >= 0.8 THEN 'ideal'
        WHEN kpa >= 0.4 THEN 'low' ELSE 'mould_risk' END AS band,
    count(*) AS readings,
    sum(least(epoch_ms(next_ts) - epoch_ms(ts), 3600000))::BIGINT AS duration_ms
FROM held
GROUP BY ALL
