-- uses: project_readings, conform_measurements
SELECT c.message_id, c.ts, upper(device_id) AS device_id, upper(gateway_id) AS gateway_id,
    c.* EXCLUDE (message_id, ts, status), received_at
FROM conform_measurements c JOIN project_readings r ON r.message_id = c.message_id
WHERE status = 'ok'
