-- uses: keyed_measurements as measured, device_hours, seen_devices
SELECT device_id, gateway_id, ts_hour, device_name, gateway_name, sample_count,
    COLUMNS('^(temperature|humidity|dew_point)')
FROM device_hours JOIN seen_devices ON device_fk = device_id || '/' || gateway_id
WHERE ts_hour < TIMESTAMPTZ '2025-03-11 18:00:00+00'
    AND ts_hour >= TIMESTAMPTZ '2025-03-11 18:30:00+00' - INTERVAL 1095 DAY
