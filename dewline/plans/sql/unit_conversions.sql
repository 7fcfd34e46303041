-- uses: all_measurements as measured, derived_metrics
SELECT id, temperature_fahrenheit, temperature_kelvin, pressure_hectopascals,
    pressure_millimeters_of_mercury, pressure_inches_of_mercury
FROM derived_metrics
