-- What each known gateway would be served, and whether that holds the download settings.
-- uses: polling_gateways as asking, assigned_documents, audit_gateway_configs, apply_config_defaults
WITH faults AS (
    SELECT name AS config_name, bool_or(error = 'invalid_json') AS unreadable, count(*) AS found
    FROM audit_gateway_configs GROUP BY name
), stated AS (
    SELECT name AS config_name, list(path) AS paths,
        bool_or(path = 'remote_cfg_use' AND value = 'true') AS downloads
    FROM apply_config_defaults WHERE NOT is_default GROUP BY name
)
SELECT mac, config_name, resolved_by,
    CASE WHEN config_name IS NULL THEN 'not_found' WHEN unreadable THEN 'invalid_json'
        WHEN NOT unreadable THEN 'invalid_schema' ELSE 'ok' END AS status,
    coalesce(found, 0) AS violations,
    if(status = 'ok', list_filter(
        ['remote_cfg_auth_basic_pass', 'remote_cfg_auth_basic_user', 'remote_cfg_auth_type',
            'remote_cfg_refresh_interval_minutes', 'remote_cfg_url', 'remote_cfg_use'],
        lambda wanted: NOT list_contains(coalesce(paths, []), wanted)), NULL) AS missing_keys,
    coalesce(len(missing_keys) = 0 AND downloads, false) AS ready
FROM assigned_documents LEFT JOIN faults USING (config_name) LEFT JOIN stated USING (config_name)
