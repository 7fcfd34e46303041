SELECT message_id, received_at, topic, octet_length(payload)::INT AS payload_bytes
FROM gateway_messages
WHERE payload_bytes <= 8192 AND starts_with(topic, 'sensor/') AND NOT ends_with(topic, 'gw_status')
