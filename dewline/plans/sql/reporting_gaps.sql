WITH reports AS (
    SELECT DISTINCT device_fk, ts FROM measurements
    WHERE ts BETWEEN received_at - INTERVAL 3 DAY AND received_at + INTERVAL 3 DAY
), intervals AS (
    SELECT device_fk, ts AS gap_start,
        lead(ts) OVER (PARTITION BY device_fk ORDER BY ts) AS gap_end,
        epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
    FROM reports
)
SELECT *, quantile_disc(gap_ms, 0.5) OVER (PARTITION BY device_fk) AS usual_ms
FROM intervals
QUALIFY gap_ms > 3 * usual_ms
