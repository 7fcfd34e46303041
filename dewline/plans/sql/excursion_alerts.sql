-- uses: placed_measurements
WITH decided AS (
    SELECT *, (temperature < temperature_low OR temperature > temperature_high) IS TRUE AS bad
    FROM placed_measurements
    WHERE temperature IS NOT NULL
        AND ts BETWEEN received_at - INTERVAL 6 HOUR AND received_at + INTERVAL 6 HOUR
)
SELECT id, device_fk, ts, if(bad, 'raised', 'cleared') AS event, temperature
FROM decided
WINDOW device AS (PARTITION BY device_fk ORDER BY received_at, id)
QUALIFY lag(bad, 1) OVER device AND lag(bad, 2) OVER device
    AND bad != lag(bad, 3, false) OVER device
