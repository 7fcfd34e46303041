WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY device_fk ORDER BY ts, id)
        - row_number() OVER (PARTITION BY device_fk, temperature ORDER BY ts, id) AS island
    FROM measurements
    WHERE temperature IS NOT NULL
)
SELECT first(id ORDER BY ts, id) AS first_id, device_fk, temperature, min(ts) AS started,
    max(ts) AS ended, count(*) AS readings
FROM islands
GROUP BY device_fk, temperature, island
HAVING count(DISTINCT ts) >= 5 AND ended >= started + INTERVAL 3 HOUR
