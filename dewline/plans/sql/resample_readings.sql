WITH points AS (
    SELECT device_fk, epoch_ms(ts) AS ms, avg(temperature) AS value,
        lead(ms) OVER onward AS next_ms, lead(value) OVER onward AS next_value
    FROM measurements
    WHERE temperature IS NOT NULL
    GROUP BY device_fk, ms
    WINDOW onward AS (PARTITION BY device_fk ORDER BY ms)
), ticks AS (
    SELECT *, (floor(ms / 900000)::BIGINT + unnest(range(5))) * 900000 AS tick FROM points
)
SELECT device_fk, epoch_ms(tick) AT TIME ZONE 'UTC' AS grid_ts,
    if(tick = ms, value, value + (next_value - value) * (tick - ms) / (next_ms - ms))
        AS temperature,
    tick != ms AS interpolated
FROM ticks
WHERE tick = ms OR (tick > ms AND tick < next_ms AND next_ms - ms <= 3600000)
