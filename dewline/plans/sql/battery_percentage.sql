-- uses: all_measurements as measured, derived_metrics
SELECT id, battery_voltage, battery_percentage, known_percentage FROM derived_metrics
