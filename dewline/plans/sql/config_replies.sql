-- The reply to each request, without the body, whose spelling is free.
-- uses: assign_gateway_configs, audit_gateway_configs, apply_config_defaults
WITH faults AS (
    SELECT name, bool_or(error = 'invalid_json') AS unreadable FROM audit_gateway_configs GROUP BY 1
)
SELECT request_id, config_name,
    CASE WHEN config_name IS NULL THEN 'not_found' WHEN unreadable THEN 'invalid_json'
        WHEN NOT unreadable THEN 'invalid_schema' ELSE 'ok' END AS status,
    if(status = 'ok', coalesce(nullif(s.value, ''), mac, s.value), NULL) AS gw_mac
FROM assign_gateway_configs
LEFT JOIN faults ON faults.name = config_name
LEFT JOIN apply_config_defaults s ON s.name = config_name AND s.path = 'gw_mac' AND NOT is_default
