-- The measurements that arrived within six hours of their hour's end.
SELECT * FROM measurements WHERE received_at < date_trunc('hour', ts) + INTERVAL 7 HOUR
