-- uses: archived_advertisements as advertised, decoded_frames
SELECT m.id, m.ts, m.device_fk, m.rssi, f.* EXCLUDE (raw_data, frame), m.received_at
FROM measurements m
JOIN devices d ON d.id = m.device_fk
JOIN advertisements a ON a.ts = m.ts
    AND upper(a.device_id) = upper(d.device_id) AND upper(a.gateway_id) = upper(d.gateway_id)
JOIN decoded_frames f ON f.raw_data = a.raw_data
WHERE coalesce(m.temperature, m.humidity, m.pressure, m.acceleration_x, m.acceleration_y,
    m.acceleration_z, m.battery_voltage, m.tx_power, m.movement_counter,
    m.measurement_sequence_number, m.data_format) IS NULL
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY frame) = 1
