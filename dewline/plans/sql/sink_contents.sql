-- uses: stored_measurements, to_points
WITH held AS (
    SELECT 'table' AS sink, message_id, device_id, gateway_id, ts FROM stored_measurements
    UNION
    SELECT 'points', message_id, upper(device), upper(gateway), ts FROM to_points
)
SELECT sink, device_id, gateway_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM held
GROUP BY ALL
