SELECT * FROM measurements
