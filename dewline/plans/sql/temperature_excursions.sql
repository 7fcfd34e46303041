-- uses: placed_measurements
WITH sided AS (
    SELECT *, CASE WHEN temperature > temperature_high THEN 'high'
        WHEN temperature < temperature_low THEN 'low' END AS side
    FROM placed_measurements
    WHERE temperature IS NOT NULL
), marked AS (
    SELECT *, (lag(side) OVER device = side AND lag(ts) OVER device >= ts - INTERVAL 60 MINUTE)
        IS NOT TRUE AS starts
    FROM sided
    WINDOW device AS (PARTITION BY device_fk ORDER BY ts, id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY device_fk ORDER BY ts, id) AS episode FROM marked
)
SELECT first(id ORDER BY ts, id) AS first_id, device_fk, side, min(ts) AS started, max(ts) AS ended,
    count(*) AS readings, if(side = 'high', max(temperature), min(temperature)) AS peak
FROM numbered
WHERE side IS NOT NULL
GROUP BY device_fk, episode, side
