SELECT device_fk, date_trunc('hour', ts) AS ts_hour, count(*) AS readings,
    min(received_at) AS waiting_since
FROM measurements m
WHERE ts < TIMESTAMPTZ '2025-03-10 12:00:00+00' AND NOT EXISTS (
    FROM measurements_hourly h
    WHERE h.device_fk = m.device_fk AND h.ts_hour = date_trunc('hour', m.ts))
GROUP BY ALL
