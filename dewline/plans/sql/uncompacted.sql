-- The measurements that the hourly rows in `rolled_up` do not account for.
SELECT m.*
FROM measurements m
LEFT JOIN rolled_up h ON h.device_fk = m.device_fk AND h.ts_hour = date_trunc('hour', m.ts)
    AND m.received_at <= h.rolled_up_at AND h.ts_hour < TIMESTAMPTZ '2025-03-10 12:00:00+00'
QUALIFY h.device_fk IS NULL OR count(*) OVER (PARTITION BY h.device_fk, h.ts_hour) > h.sample_count
