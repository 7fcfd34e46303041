SELECT message_id, received_at, topic, octet_length(payload)::INT AS payload_bytes
FROM gateway_messages
QUALIFY (lag(received_at) OVER (PARTITION BY topic, payload ORDER BY received_at, message_id)
    >= received_at - INTERVAL 60 SECOND) IS NOT TRUE
