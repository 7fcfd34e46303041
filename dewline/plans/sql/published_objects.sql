-- uses: measurements_calculated, latest_measurements, measurements_hourly_calculated
SELECT 'devices' AS object_name, 'table' AS kind, count(*) AS row_count FROM devices
UNION ALL SELECT 'measurements', 'table', count(*) FROM measurements
UNION ALL SELECT 'measurements_hourly', 'table', count(*) FROM measurements_hourly
UNION ALL SELECT 'measurements_calculated', 'view', count(*) FROM measurements_calculated
UNION ALL SELECT 'latest_measurements', 'view', count(*) FROM latest_measurements
UNION ALL
SELECT 'measurements_hourly_calculated', 'view', count(*) FROM measurements_hourly_calculated
