-- uses: polling_gateways as asking, assigned_documents, apply_config_defaults
SELECT mac, requests, last_request,
    if(try_cast(value AS BIGINT) > 0, try_cast(value AS BIGINT), 60) AS refresh_minutes,
    CASE WHEN requests = 0 THEN 'never'
        WHEN last_request + to_minutes(2 * refresh_minutes) < TIMESTAMPTZ '2025-03-11 18:30:00+00'
            THEN 'overdue'
        ELSE 'ok' END AS state
FROM assigned_documents
LEFT JOIN apply_config_defaults
    ON name = config_name AND path = 'remote_cfg_refresh_interval_minutes'
