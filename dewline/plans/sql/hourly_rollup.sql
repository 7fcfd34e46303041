-- uses: all_measurements as measured, device_hours
SELECT * FROM device_hours WHERE ts_hour < TIMESTAMPTZ '2025-03-10 12:00:00+00'
