-- uses: placed_measurements
WITH sorted AS (
    SELECT gateway_id, count(*) AS readings,
        list_sort(list(floor((epoch_us(received_at) - epoch_us(ts)) / 1000)::BIGINT)) AS lags
    FROM placed_measurements
    GROUP BY gateway_id
), ranked AS (
    SELECT *, lags[(readings + 1) // 2] AS median_lag_ms,
        lags[(99 * readings + 99) // 100] AS p99_lag_ms
    FROM sorted
)
SELECT * EXCLUDE (lags), round(median_lag_ms / 1000)::BIGINT AS offset_seconds,
    len(list_filter(lags, lambda ms: ms > median_lag_ms + 21600000)) AS late_readings
FROM ranked
