-- Each measurement with its tag and gateway in upper case, and the tag's placement, if listed.
SELECT m.*, upper(d.device_id) AS device_id, upper(d.gateway_id) AS gateway_id,
    placement, temperature_low, temperature_high
FROM measurements m
JOIN devices d ON d.id = m.device_fk
LEFT JOIN tag_placements p ON p.device_id = upper(d.device_id)
