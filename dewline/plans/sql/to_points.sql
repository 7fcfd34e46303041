-- uses: project_readings
SELECT message_id, field, device_id AS device, device_name, gateway_id AS gateway, gateway_name,
    ts, value
FROM project_readings
UNPIVOT (value FOR field IN (
    rssi, temperature, humidity, pressure,
    acceleration_x AS accX, acceleration_y AS accY, acceleration_z AS accZ,
    battery_voltage AS batteryVoltage, tx_power AS txPower, movement_counter AS movementCounter,
    measurement_sequence_number AS measurementSequenceNumber))
