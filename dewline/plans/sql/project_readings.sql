-- uses: extract_topic_ids, parse_payloads
WITH timed AS (
    SELECT *, try(epoch_ms(trunc(coalesce(ts, gwts) * 1000)::BIGINT)) AS moment
    FROM extract_topic_ids
    JOIN parse_payloads USING (message_id)
    JOIN gateway_messages USING (message_id)
)
SELECT message_id, received_at, moment AT TIME ZONE 'UTC' AS ts,
    device_id,
    coalesce((SELECT arg_max(name, entry_no) FROM tag_names WHERE mac = device_id), device_id)
        AS device_name,
    gateway_id,
    coalesce((SELECT arg_max(name, entry_no) FROM gateway_names WHERE mac = gateway_id), gateway_id)
        AS gateway_name,
    coalesce(coords, '') AS coordinates, 'sensor-gateway' AS provider_id,
    coalesce(data, '') AS raw_data,
    rssi, temperature, humidity, pressure,
    accel_x AS acceleration_x, accel_y AS acceleration_y, accel_z AS acceleration_z,
    voltage AS battery_voltage, tx_power, movement_counter, measurement_sequence_number, data_format
FROM timed
WHERE year(moment) BETWEEN 1000 AND 9999
