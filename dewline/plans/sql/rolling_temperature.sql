SELECT id, device_fk, ts, count(temperature) OVER past_hour AS samples,
    avg(temperature) OVER past_hour AS temperature_mean,
    min(temperature) OVER past_hour AS temperature_min,
    max(temperature) OVER past_hour AS temperature_max
FROM measurements
WINDOW past_hour AS (PARTITION BY device_fk ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
