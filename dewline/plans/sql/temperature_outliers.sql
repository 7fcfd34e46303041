WITH centred AS (
    SELECT *, (temperature * 10000)::BIGINT AS units,
        median(units) OVER (PARTITION BY device_fk, ts::DATE) AS middle
    FROM measurements
    WHERE temperature IS NOT NULL
), scaled AS (
    SELECT *, median(abs(units - middle)) OVER device_day AS spread, count(*) OVER device_day AS n
    FROM centred
    WINDOW device_day AS (PARTITION BY device_fk, ts::DATE)
)
SELECT id, device_fk, ts, temperature, middle / 10000 AS day_median, spread / 10000 AS day_deviation
FROM scaled
WHERE n >= 10 AND spread > 0 AND abs(units - middle) > 5 * spread
