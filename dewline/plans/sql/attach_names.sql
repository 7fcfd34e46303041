-- uses: extract_topic_ids, normalize_macs
SELECT message_id, device_id, coalesce(t.name, device_id) AS device_name,
    gateway_id, coalesce(g.name, gateway_id) AS gateway_name
FROM extract_topic_ids
LEFT JOIN normalize_macs t ON t.kind = 'tag' AND t.mac = replace(upper(device_id), ':', '')
LEFT JOIN normalize_macs g ON g.kind = 'gateway' AND g.mac = replace(upper(gateway_id), ':', '')
