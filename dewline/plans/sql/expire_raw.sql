SELECT * FROM measurements WHERE ts >= TIMESTAMPTZ '2023-03-11 12:30:00+00'
