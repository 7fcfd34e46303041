-- Each device, as if its gateway asked for its document.
SELECT *, nullif(regexp_replace(upper(gateway_id), '[^0-9A-F]', '', 'g'), '') AS mac,
    NULL::VARCHAR AS url_name, false AS name_usable
FROM devices
