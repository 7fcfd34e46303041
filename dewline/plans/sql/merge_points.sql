-- uses: to_points
SELECT device, device_name, gateway, gateway_name, ts, field,
    last(value ORDER BY received_at, message_id) AS value, count(*) AS writes
FROM to_points JOIN gateway_messages USING (message_id)
GROUP BY ALL
