-- uses: timely_measurements as measured, device_hours
SELECT * FROM device_hours
WHERE ts_hour + INTERVAL 7 HOUR <= (SELECT max(received_at) FROM measurements)
