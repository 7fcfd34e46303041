WITH figures AS (
    SELECT d.id AS device_fk, count(m.id) AS readings, max(ts) AS max_ts,
        max(received_at) AS last_received,
        last(battery_voltage ORDER BY received_at, m.id) FILTER (battery_voltage IS NOT NULL)
            AS battery_voltage
    FROM devices d LEFT JOIN measurements m ON m.device_fk = d.id
    GROUP BY d.id
)
SELECT *, CASE WHEN readings = 0 THEN 'no_data'
    WHEN last_received < TIMESTAMPTZ '2025-03-10 06:30:00+00' THEN 'silent'
    WHEN battery_voltage < 2.5 THEN 'low_battery' ELSE 'ok' END AS state
FROM figures
