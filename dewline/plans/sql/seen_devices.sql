-- The pairs that have storable readings, with the names of the last one.
-- uses: project_readings, conform_measurements
SELECT upper(device_id) AS device_id, upper(gateway_id) AS gateway_id,
    last(device_name ORDER BY received_at, message_id) AS device_name,
    last(gateway_name ORDER BY received_at, message_id) AS gateway_name,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM project_readings
WHERE message_id IN (SELECT message_id FROM conform_measurements WHERE status = 'ok')
GROUP BY 1, 2
