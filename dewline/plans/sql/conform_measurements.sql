-- uses: project_readings
WITH rounded AS (
    -- Text is a double's shortest form. Clamping keeps wild values castable and still out of range.
    SELECT message_id,
        if(COLUMNS('^(temperature|humidity|acceleration_.)$') IS NULL, NULL, greatest(-1e12,
            least(1e12, COLUMNS('^(temperature|humidity|acceleration_.)$'))))
            ::VARCHAR::DECIMAL(18, 4) AS "\1",
        if(battery_voltage IS NULL, NULL, greatest(-1e12, least(1e12, battery_voltage)))
            ::VARCHAR::DECIMAL(18, 3) AS battery_voltage,
        round(COLUMNS('^(rssi|pressure|tx_power|movement_.*|measurement_.*|data_format)$')) AS "\1"
    FROM project_readings
    WHERE greatest(length(device_id), length(gateway_id)) <= 17
        AND greatest(length(device_name), length(gateway_name)) <= 100
), fitting AS (
    SELECT * FROM rounded
    WHERE (rssi BETWEEN -32768 AND 32767
        AND greatest(abs(temperature), abs(humidity),
            abs(acceleration_x), abs(acceleration_y), abs(acceleration_z)) < 1000
        AND pressure BETWEEN 0 AND 4294967295 AND abs(battery_voltage) < 100
        AND tx_power BETWEEN -128 AND 127 AND movement_counter BETWEEN 0 AND 65535
        AND measurement_sequence_number BETWEEN 0 AND 16777215
        AND data_format BETWEEN 0 AND 255) IS NOT FALSE
)
SELECT r.message_id, r.ts, if(f.message_id IS NULL, 'out_of_range', 'ok') AS status,
    f.rssi::SMALLINT AS rssi, f.temperature::DECIMAL(7, 4) AS temperature,
    f.humidity::DECIMAL(7, 4) AS humidity, f.pressure::BIGINT AS pressure,
    f.acceleration_x::DECIMAL(7, 4) AS acceleration_x,
    f.acceleration_y::DECIMAL(7, 4) AS acceleration_y,
    f.acceleration_z::DECIMAL(7, 4) AS acceleration_z,
    f.battery_voltage::DECIMAL(5, 3) AS battery_voltage, f.tx_power::TINYINT AS tx_power,
    f.movement_counter::INT AS movement_counter,
    f.measurement_sequence_number::INT AS measurement_sequence_number,
    f.data_format::SMALLINT AS data_format
FROM project_readings r LEFT JOIN fitting f ON f.message_id = r.message_id
