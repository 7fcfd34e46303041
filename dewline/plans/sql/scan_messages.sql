SELECT topic_filter, message_id, received_at, topic, octet_length(payload)::INT AS payload_bytes
FROM (SELECT *, string_split(topic, '/') AS levels FROM gateway_messages),
    unnest(['sensor/#', 'sensor/+/gw_status', '+/+/+']) AS filters(topic_filter)
WHERE CASE topic_filter
    WHEN 'sensor/#' THEN levels[1] = 'sensor'
    WHEN '+/+/+' THEN len(levels) = 3 AND NOT starts_with(topic, '$')
    ELSE len(levels) = 3 AND levels[1] = 'sensor' AND levels[3] = 'gw_status' END
