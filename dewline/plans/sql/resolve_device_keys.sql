-- uses: project_readings
SELECT message_id, r.device_id, r.gateway_id, d.id AS device_fk, d.id IS NULL AS orphan
FROM project_readings r
LEFT JOIN devices d
    ON upper(d.device_id) = upper(r.device_id) AND upper(d.gateway_id) = upper(r.gateway_id)
