SELECT id, ts, device_fk, greatest(count(*) OVER () - 5000, 0) AS backlog
FROM measurements
WHERE ts < TIMESTAMPTZ '2025-03-05 12:30:00+00'
ORDER BY ts, id
LIMIT 5000
