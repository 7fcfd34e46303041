-- uses: placed_measurements
WITH hears AS (
    SELECT *, count(*) OVER (PARTITION BY device_id) AS hearers
    FROM (SELECT DISTINCT gateway_id, device_id FROM placed_measurements)
), backups AS (
    SELECT a.gateway_id, b.gateway_id AS backup_gateway, count(*) AS shared
    FROM hears a JOIN hears b ON a.device_id = b.device_id AND a.gateway_id != b.gateway_id
    GROUP BY a.gateway_id, b.gateway_id
    QUALIFY row_number() OVER (PARTITION BY a.gateway_id ORDER BY shared DESC, b.gateway_id) = 1
)
SELECT gateway_id, count(*) AS tags, count(*) FILTER (hearers = 1) AS sole_tags, backup_gateway,
    coalesce(shared, 0) AS backup_tags
FROM hears LEFT JOIN backups USING (gateway_id)
GROUP BY ALL
