SELECT device_fk, max(ts) AS max_ts FROM measurements GROUP BY device_fk
