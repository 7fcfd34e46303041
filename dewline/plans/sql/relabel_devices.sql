-- uses: normalize_macs
SELECT id, coalesce(t.name, device_id) AS device_name, coalesce(g.name, gateway_id) AS gateway_name,
    coalesce(t.name, device_id) != d.device_name OR coalesce(g.name, gateway_id) != d.gateway_name
        AS changed
FROM devices d
LEFT JOIN normalize_macs t
    ON t.kind = 'tag' AND t.mac = regexp_replace(upper(device_id), '[^0-9A-F]', '', 'g')
LEFT JOIN normalize_macs g
    ON g.kind = 'gateway' AND g.mac = regexp_replace(upper(gateway_id), '[^0-9A-F]', '', 'g')
