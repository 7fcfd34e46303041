-- The rows of `asking(mac, url_name, name_usable)` with the document chosen for each.
-- uses: normalize_macs
WITH labelled AS (
    SELECT a.*, lower(regexp_replace(n.name, '[\s\pZ\x0b\x85]+', '-', 'g')) AS slug
    FROM asking a LEFT JOIN normalize_macs n ON n.kind = 'gateway' AND n.mac = a.mac
), resolved AS (
    SELECT *, CASE
        WHEN slug NOT IN ('', 'gw_cfg') AND slug IN (SELECT name FROM gateway_configs) THEN 'name'
        WHEN mac IN (SELECT name FROM gateway_configs) THEN 'mac'
        WHEN mac IS NULL AND name_usable AND url_name IN (SELECT name FROM gateway_configs)
            THEN 'url'
        WHEN 'gw_cfg' IN (SELECT name FROM gateway_configs) THEN 'default'
        ELSE 'none' END AS resolved_by
    FROM labelled
)
SELECT *, CASE resolved_by WHEN 'name' THEN slug WHEN 'mac' THEN mac WHEN 'url' THEN url_name
    WHEN 'default' THEN 'gw_cfg' END AS config_name
FROM resolved
