-- uses: classify_messages, payload_members
WITH payloads AS (
    SELECT message_id,
        map_from_entries(list((key, content))) AS strings,
        map_from_entries(list((key, number))) AS numbers,
        max(value::VARCHAR) FILTER (key = 'aoa') AS angles
    FROM payload_members
    GROUP BY message_id
)
SELECT message_id,
    strings['gw_mac'] AS gw_mac, strings['id'] AS id, strings['data'] AS data,
    strings['coords'] AS coords,
    list_transform(json_extract(coalesce(angles, '[]'), '$[*]'),
        lambda angle: coalesce(angle::VARCHAR, 'null')) AS aoa,
    numbers['ts'] AS ts, numbers['gwts'] AS gwts, numbers['rssi'] AS rssi,
    numbers['temperature'] AS temperature, numbers['humidity'] AS humidity,
    numbers['pressure'] AS pressure, numbers['accelX'] AS accel_x, numbers['accelY'] AS accel_y,
    numbers['accelZ'] AS accel_z, numbers['voltage'] AS voltage, numbers['txPower'] AS tx_power,
    numbers['movementCounter'] AS movement_counter,
    numbers['measurementSequenceNumber'] AS measurement_sequence_number,
    numbers['dataFormat'] AS data_format
FROM classify_messages LEFT JOIN payloads USING (message_id)
WHERE outcome IN ('accepted', 'short_topic')
