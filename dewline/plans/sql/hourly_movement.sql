WITH steps AS (
    SELECT *, if(lag(ts) OVER device >= ts - INTERVAL 24 HOUR,
        ((movement_counter - lag(movement_counter) OVER device) % 255 + 255) % 255, 0) AS step
    FROM measurements
    WHERE movement_counter IS NOT NULL
    WINDOW device AS (PARTITION BY device_fk ORDER BY ts, id)
)
SELECT device_fk, date_trunc('hour', ts) AS ts_hour,
    max(movement_counter) - min(movement_counter) AS movement_counter_delta,
    sum(step)::BIGINT AS movements
FROM steps
GROUP BY ALL
