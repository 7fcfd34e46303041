-- The hourly statistics of the rows of `measured`. An exact mean is cut, by whole-number division,
-- one place after its last and then rounded.
-- uses: derived_metrics
WITH figures AS (
    SELECT date_trunc('hour', ts) AS ts_hour, device_fk, count(*) AS sample_count,
        max(received_at) AS rolled_up_at,
        max(movement_counter) - min(movement_counter) AS movement_counter_delta,
        ((sum(COLUMNS('^(rssi|temperature|humidity|pressure|acceleration_.|battery_.*)$'))
            * 100000)::HUGEINT
            // count(COLUMNS('^(rssi|temperature|humidity|pressure|acceleration_.|battery_.*)$'))
            )::BIGINT * 0.00001 AS "\1",
        avg(COLUMNS('^(acceleration_total|absolute_humidity|.*_point|.*_deficit)$'))
            ::VARCHAR AS "\1",
        min(COLUMNS('^(rssi|temperature|.*humidity|pressure|acceleration_.*|.*_point|.*_deficit)$'))
            ::VARCHAR AS "\1_min",
        max(COLUMNS('^(rssi|temperature|.*humidity|pressure|acceleration_.*|.*_point|.*_deficit)$'))
            ::VARCHAR AS "\1_max"
    FROM derived_metrics
    GROUP BY ts_hour, device_fk
)
SELECT ts_hour, device_fk, sample_count,
    try_cast(COLUMNS('^rssi') AS DECIMAL(6, 2)),
    try_cast(COLUMNS('^temperature') AS DECIMAL(7, 4)),
    try_cast(COLUMNS('^humidity') AS DECIMAL(7, 4)),
    try_cast(COLUMNS('^pressure') AS DECIMAL(10, 4)),
    try_cast(COLUMNS('^acceleration_x') AS DECIMAL(7, 4)),
    try_cast(COLUMNS('^acceleration_y') AS DECIMAL(7, 4)),
    try_cast(COLUMNS('^acceleration_z') AS DECIMAL(7, 4)),
    try_cast(COLUMNS('^acceleration_total') AS DECIMAL(7, 4)),
    battery_voltage::DECIMAL(5, 3) AS battery_voltage,
    movement_counter_delta,
    try_cast(COLUMNS('^absolute_humidity') AS DECIMAL(8, 4)),
    try_cast(COLUMNS('^dew_point') AS DECIMAL(7, 4)),
    try_cast(COLUMNS('^frost_point') AS DECIMAL(7, 4)),
    try_cast(COLUMNS('^vapor_pressure_deficit') AS DECIMAL(7, 4))::DECIMAL(8, 5),
    battery_percentage::DECIMAL(6, 3)::DECIMAL(5, 2) AS battery_percentage,
    rolled_up_at
FROM figures
