WITH marked AS (
    SELECT device_fk, ts, (lag(ts) OVER (PARTITION BY device_fk ORDER BY ts)
        >= ts - INTERVAL 60 MINUTE) IS NOT TRUE AS starts
    FROM measurements
    WHERE ts BETWEEN received_at - INTERVAL 6 HOUR AND received_at + INTERVAL 6 HOUR
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY device_fk ORDER BY ts) AS visit FROM marked
)
SELECT device_fk, min(ts) AS arrived, max(ts) AS last_heard, count(*) AS readings
FROM numbered
GROUP BY device_fk, visit
