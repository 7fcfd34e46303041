-- uses: placed_measurements
WITH best AS (
    SELECT device_id, date_trunc('hour', ts) AS ts_hour, gateway_id, avg(rssi) AS rssi_mean
    FROM placed_measurements
    WHERE rssi IS NOT NULL
    GROUP BY device_id, ts_hour, gateway_id
    QUALIFY row_number() OVER (
        PARTITION BY device_id, ts_hour ORDER BY rssi_mean DESC, gateway_id) = 1
)
SELECT device_id, ts_hour,
    lag(gateway_id) OVER (PARTITION BY device_id ORDER BY ts_hour) AS from_gateway,
    gateway_id AS to_gateway, rssi_mean
FROM best
QUALIFY from_gateway != to_gateway
