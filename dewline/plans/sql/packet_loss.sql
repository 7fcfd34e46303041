WITH steps AS (
    SELECT device_fk, ((measurement_sequence_number - lag(measurement_sequence_number)
        OVER (PARTITION BY device_fk ORDER BY ts, id)) % 65535 + 65535) % 65535 AS step
    FROM measurements
    WHERE measurement_sequence_number IS NOT NULL
        AND ts BETWEEN received_at - INTERVAL 3 DAY AND received_at + INTERVAL 3 DAY
)
SELECT device_fk, count(*) AS readings, count(*) FILTER (step = 0) AS repeats,
    count(*) FILTER (step > 10000) AS restarts,
    coalesce(sum(step - 1) FILTER (step > 0 AND step <= 10000), 0)::BIGINT AS lost,
    lost / (lost + readings - repeats) AS loss_rate
FROM steps
GROUP BY device_fk
