-- The parts of each exported line, without the field values, whose spelling is free.
-- uses: to_points
SELECT array_to_string(['sensor'] || list_transform(
        list_filter([['device', device], ['device_name', device_name], ['gateway', gateway],
            ['gateway_name', gateway_name]], lambda tag: tag[2] != ''),
        lambda tag: tag[1] || '=' || replace(replace(replace(
            regexp_replace(tag[2], '([, =])', '\\\1', 'g'),
            chr(10), '\n'), chr(13), '\r'), chr(9), '\t')), ',') AS series,
    string_agg(field, ',' ORDER BY field) AS field_names,
    epoch_ms(ts) AS ts_ms
FROM to_points
GROUP BY message_id, device, device_name, gateway, gateway_name, ts
