-- uses: placed_measurements
WITH marked AS (
    SELECT *, (measurement_sequence_number IS NOT NULL
        AND lag(ts) OVER same >= ts - INTERVAL 5 SECOND) IS NOT TRUE AS starts
    FROM placed_measurements
    WINDOW same AS (PARTITION BY device_id, measurement_sequence_number ORDER BY ts, id)
), grouped AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY device_id ORDER BY measurement_sequence_number, ts, id) AS original
    FROM marked
)
SELECT id, ts, device_fk, device_id, rssi, temperature, humidity, pressure,
    acceleration_x, acceleration_y, acceleration_z, battery_voltage, tx_power, movement_counter,
    measurement_sequence_number, data_format,
    count(*) OVER members AS copies, count(DISTINCT device_fk) OVER members AS gateways
FROM grouped
WINDOW members AS (PARTITION BY device_id, original)
QUALIFY row_number() OVER (PARTITION BY device_id, original ORDER BY rssi DESC NULLS LAST, id) = 1
