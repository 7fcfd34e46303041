-- uses: all_measurements as measured, derived_metrics
SELECT m.id, ts, device_fk, device_id, device_name, gateway_id, gateway_name,
    rssi, temperature, humidity, pressure, acceleration_x, acceleration_y, acceleration_z,
    battery_voltage, tx_power, movement_counter, measurement_sequence_number, data_format,
    equilibrium_vapor_pressure, pressure_hectopascals, pressure_millimeters_of_mercury,
    pressure_inches_of_mercury, vapor_pressure_deficit, temperature_fahrenheit, temperature_kelvin,
    dew_point, frost_point, absolute_humidity, air_density, acceleration_total,
    acceleration_angle_x, acceleration_angle_y, acceleration_angle_z, battery_percentage
FROM derived_metrics m JOIN devices d ON d.id = m.device_fk
