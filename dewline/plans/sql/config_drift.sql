-- uses: audit_gateway_configs, apply_config_defaults
WITH valid AS (SELECT name FROM gateway_configs ANTI JOIN audit_gateway_configs USING (name))
SELECT v.name, r.path, own.value, base.value AS baseline_value
FROM valid v
JOIN config_rules r ON 'gw_cfg' IN (FROM valid)
LEFT JOIN apply_config_defaults own ON own.name = v.name AND own.path = r.path
LEFT JOIN apply_config_defaults base ON base.name = 'gw_cfg' AND base.path = r.path
WHERE own.value IS DISTINCT FROM base.value
