SELECT * FROM measurements_hourly WHERE ts_hour >= TIMESTAMPTZ '2022-03-11 12:30:00+00'
