-- Five ticks of ingestion and maintenance, six hours apart, with event times moved on by two hours.
-- An hour is rolled up at the first tick that finds it closed and with rows. A raw row leaves at the
-- first tick that finds it covered or expired. An expired hour is rolled up anew whenever rows come.
-- uses: ingest_messages, stored_measurements
WITH ticks AS (
    SELECT tick, TIMESTAMPTZ '2025-03-10 18:30:00+00' + to_hours(6 * tick) AS as_of
    FROM range(5) numbers(tick)
), landed AS (
    SELECT message_id, outcome, reason,
        (SELECT min(tick) FROM ticks WHERE received_at < as_of OR tick = 4) AS landing
    FROM ingest_messages JOIN gateway_messages USING (message_id)
), raw AS (
    SELECT *, date_trunc('hour', ts) AS ts_hour,
        (SELECT min(tick) FROM ticks
            WHERE tick >= landing AND ts < date_trunc('hour', as_of)) AS closing,
        (SELECT coalesce(min(tick), 5) FROM ticks
            WHERE tick >= landing AND ts < as_of - INTERVAL 60 DAY) AS expiry
    FROM (
        SELECT [upper(device_id), upper(gateway_id)] AS pair, ts, received_at, 0 AS landing
        FROM measurements JOIN devices d ON d.id = device_fk
        UNION ALL
        SELECT [device_id, gateway_id], ts + INTERVAL 2 HOUR, received_at, landing
        FROM stored_measurements JOIN landed USING (message_id)
    )
), given AS (
    SELECT [upper(device_id), upper(gateway_id)] AS pair, ts_hour, -1 AS made, sample_count,
        rolled_up_at
    FROM measurements_hourly JOIN devices d ON d.id = device_fk
), offered AS (
    SELECT *, (SELECT coalesce(min(tick), 5) FROM ticks
        WHERE tick >= made AND ts_hour < as_of - INTERVAL 365 DAY) AS dropped
    FROM (
        FROM given
        UNION ALL
        SELECT pair, ts_hour, closing, count(*), max(received_at)
        FROM raw WHERE closing IS NOT NULL GROUP BY ALL
    )
), hours AS (
    FROM offered QUALIFY made > lag(dropped, 1, -2) OVER (PARTITION BY pair, ts_hour ORDER BY made)
), fates AS (
    SELECT landing, made IS NOT NULL
            AND count(*) OVER (PARTITION BY h.pair, h.ts_hour, made) <= sample_count AS compacted,
        if(compacted, closing, expiry) AS leaving
    FROM raw r LEFT JOIN hours h ON h.pair = r.pair AND h.ts_hour = r.ts_hour
        AND closing BETWEEN made AND dropped AND received_at <= rolled_up_at
)
SELECT as_of,
    (SELECT count(*) FROM landed WHERE landing <= tick AND outcome = 'accepted') AS processed,
    (SELECT count(*) FROM landed WHERE landing <= tick AND outcome = 'schema_invalid') AS invalid,
    (SELECT count(*) FROM landed WHERE landing = tick AND reason IS NULL) AS stored,
    (SELECT count(reason) FROM landed WHERE landing = tick) AS quarantined,
    (SELECT count(*) FROM hours WHERE made = tick) AS hours_added,
    (SELECT count(*) FROM fates WHERE leaving = tick AND compacted) AS raw_compacted,
    (SELECT count(*) FROM fates WHERE leaving = tick AND NOT compacted) AS raw_expired,
    (SELECT count(*) FROM hours WHERE dropped = tick) AS hours_expired,
    (SELECT count(*) FROM (SELECT pair FROM raw WHERE landing <= tick
        UNION SELECT [upper(device_id), upper(gateway_id)] FROM devices)) AS device_rows,
    (SELECT count(*) FROM fates WHERE landing <= tick AND leaving > tick) AS raw_rows,
    (SELECT count(*) FROM hours WHERE made <= tick AND dropped > tick) AS hourly_rows,
    (SELECT coalesce(sum(sample_count), 0)::BIGINT FROM hours
        WHERE made <= tick AND dropped > tick) AS hourly_samples
FROM ticks
