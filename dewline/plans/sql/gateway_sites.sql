WITH RECURSIVE links AS (
    SELECT id, upper(device_id) AS tag, upper(gateway_id) AS gateway FROM devices
), reach(gateway, other) AS (
    SELECT gateway, gateway FROM links
    UNION
    SELECT reach.gateway, far.gateway
    FROM reach JOIN links near ON near.gateway = reach.other JOIN links far ON far.tag = near.tag
)
SELECT id, site, count(DISTINCT gateway) OVER (PARTITION BY site) AS site_gateways,
    count(DISTINCT tag) OVER (PARTITION BY site) AS site_tags
FROM links JOIN (SELECT gateway, min(other) AS site FROM reach GROUP BY gateway) USING (gateway)
