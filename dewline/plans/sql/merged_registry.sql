-- The registry after the log, without the ids, which are free to choose for new pairs.
-- uses: seen_devices
SELECT coalesce(s.device_id, upper(d.device_id)) AS device_id,
    coalesce(s.gateway_id, upper(d.gateway_id)) AS gateway_id,
    d.id AS known_id,
    coalesce(s.device_name, d.device_name) AS device_name,
    coalesce(s.gateway_name, d.gateway_name) AS gateway_name,
    coalesce(d.first_seen, s.first_seen) AS first_seen,
    greatest(d.last_seen, s.last_seen) AS last_seen
FROM devices d
FULL JOIN seen_devices s ON s.device_id = upper(d.device_id) AND s.gateway_id = upper(d.gateway_id)
