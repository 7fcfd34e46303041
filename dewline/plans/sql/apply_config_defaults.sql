-- uses: config_values, audit_gateway_configs
WITH effective AS (
    SELECT *, coalesce(value, json(default_json)) AS setting
    FROM config_values ANTI JOIN audit_gateway_configs USING (name)
)
SELECT name, path,
    if(json_type = 'integer', try_cast(setting ->> '$' AS HUGEINT)::VARCHAR, setting ->> '$')
        AS value,
    type IS NULL AS is_default
FROM effective
WHERE json_type != 'object' AND setting IS NOT NULL
