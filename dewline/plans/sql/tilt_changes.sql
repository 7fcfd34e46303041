WITH vectors AS (
    SELECT id, device_fk, ts, (acceleration_x * 10000)::HUGEINT AS x,
        (acceleration_y * 10000)::HUGEINT AS y, (acceleration_z * 10000)::HUGEINT AS z,
        x * x + y * y + z * z AS square
    FROM measurements
    WHERE square > 0
), pairs AS (
    SELECT *, lag(id) OVER device AS previous_id, square * lag(square) OVER device AS squares,
        x * lag(x) OVER device + y * lag(y) OVER device + z * lag(z) OVER device AS dot
    FROM vectors
    WINDOW device AS (PARTITION BY device_fk ORDER BY ts, id)
)
SELECT id, device_fk, ts, previous_id, degrees(atan2(sqrt(squares - dot * dot), dot)) AS angle
FROM pairs
WHERE dot <= 0 OR 4 * dot * dot < 3 * squares
