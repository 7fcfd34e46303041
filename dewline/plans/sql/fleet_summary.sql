-- uses: placed_measurements
SELECT CASE WHEN gateway_id IS NULL THEN if(day IS NULL, 'fleet', 'day')
        ELSE if(day IS NULL, 'gateway', 'gateway_day') END AS level,
    gateway_id, day, count(*) AS readings, count(DISTINCT device_id) AS tags,
    count(*) FILTER (temperature IS NULL) AS no_temperature, avg(rssi) AS rssi_mean
FROM (SELECT *, received_at::DATE AS day FROM placed_measurements)
GROUP BY CUBE (gateway_id, day)
HAVING count(*) > 0
