-- uses: measurements_calculated, current_device_readings
SELECT 'device' AS mode, * FROM current_device_readings
UNION ALL
SELECT 'tag', * FROM measurements_calculated
QUALIFY row_number() OVER (PARTITION BY upper(device_id) ORDER BY ts DESC, id DESC) = 1
