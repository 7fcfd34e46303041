-- The rows of `measured` with every derived metric.
WITH terms AS (
    SELECT *, temperature::DOUBLE AS t, humidity::DOUBLE AS h, nullif(t + 273.15, 0) AS k,
        17.625 * t / nullif(243.04 + t, 0) AS water, 22.587 * t / nullif(273.86 + t, 0) AS ice,
        611.2 * exp(water) AS es, es * h / 100 AS pv, ln(if(h > 0, h / 100, NULL)) AS log_h,
        sqrt(acceleration_x::DOUBLE ** 2 + acceleration_y::DOUBLE ** 2
            + acceleration_z::DOUBLE ** 2) AS norm,
        battery_voltage AS v, pressure::HUGEINT AS p
    FROM measured
), doubles AS (
    SELECT id, es AS equilibrium_vapor_pressure,
        es * (1 - h / 100) / 1000 AS vapor_pressure_deficit,
        1000 * pv / (461.5 * k) AS absolute_humidity,
        (pressure - pv) / (287.058 * k) + pv / (461.5 * k) AS air_density,
        243.04 * (log_h + water) / (17.625 - (log_h + water)) AS dew_point_any,
        if(t >= 0, dew_point_any, NULL) AS dew_point,
        if(t >= 0, dew_point_any, 273.86 * (log_h + ice) / (22.587 - (log_h + ice))) AS frost_point,
        norm AS acceleration_total,
        degrees(acos(acceleration_x / nullif(norm, 0))) AS acceleration_angle_x,
        degrees(acos(acceleration_y / nullif(norm, 0))) AS acceleration_angle_y,
        degrees(acos(acceleration_z / nullif(norm, 0))) AS acceleration_angle_z
    FROM terms
), finite AS (
    SELECT id, if(isfinite(COLUMNS('.*_.*')), COLUMNS('.*_.*'), NULL) AS "\0" FROM doubles
), exact AS (
    SELECT id,
        (temperature * 1.8 + 32)::DECIMAL(9, 5) AS temperature_fahrenheit,
        (temperature + 273.15)::DECIMAL(8, 4) AS temperature_kelvin,
        (pressure * 0.01)::DECIMAL(12, 4) AS pressure_hectopascals,
        ((p * 100000000 // 133322)::BIGINT * 0.00001)::DECIMAL(12, 4)
            AS pressure_millimeters_of_mercury,
        ((p * 10000000 // 338639)::BIGINT * 0.00001)::DECIMAL(12, 4) AS pressure_inches_of_mercury,
        (CASE WHEN v >= 3 THEN 100 WHEN v >= 2.9 THEN 100 - (3 - v) * 250
            WHEN v >= 2.5 THEN 75 - (2.9 - v) * 125 WHEN v >= 2 THEN 25 - (2.5 - v) * 50
            WHEN v < 2 THEN 0 END)::DECIMAL(6, 3) AS known_percentage,
        coalesce(known_percentage, 0)::DECIMAL(6, 3) AS battery_percentage
    FROM terms
)
SELECT * FROM measured JOIN finite USING (id) JOIN exact USING (id)
