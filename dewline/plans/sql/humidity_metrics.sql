-- uses: all_measurements as measured, derived_metrics
SELECT id, equilibrium_vapor_pressure, vapor_pressure_deficit, absolute_humidity, air_density,
    dew_point, dew_point_any, frost_point
FROM derived_metrics
