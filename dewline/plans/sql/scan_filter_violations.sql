-- uses: registered_gateways as asking, assigned_documents, apply_config_defaults
WITH filters AS (
    SELECT name AS config_name,
        json_extract(max(value) FILTER (path = 'scan_filter_list'), '$[*]') AS elements,
        bool_or(path = 'scan_filter_allow_listed' AND value = 'true') AS allowing
    FROM apply_config_defaults
    WHERE NOT is_default
    GROUP BY name
)
SELECT id, device_id, gateway_id, config_name, if(allowing, 'not_allowed', 'blocked') AS reason
FROM assigned_documents JOIN filters USING (config_name)
WHERE len(elements) > 0 AND allowing != list_contains(
    list_transform(list_filter(elements, lambda element: json_type(element) = 'VARCHAR'),
        lambda element: regexp_replace(upper(element ->> '$'), '[^0-9A-F]', '', 'g')),
    regexp_replace(upper(device_id), '[^0-9A-F]', '', 'g'))
