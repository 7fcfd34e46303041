SELECT * FROM measurements_hourly
