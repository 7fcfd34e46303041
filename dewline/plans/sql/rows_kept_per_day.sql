-- Each table's rows per day before and after a lifecycle pass. No others may be left on disk.
-- uses: append_closed_hours as rolled_up, uncompacted
WITH counted(table_name, ts, given) AS (
    SELECT 'measurements', ts, true FROM measurements
    UNION ALL SELECT 'measurements_hourly', ts_hour, true FROM measurements_hourly
    UNION ALL SELECT 'measurements', ts, false FROM uncompacted
        WHERE ts >= TIMESTAMPTZ '2023-03-11 12:30:00+00'
    UNION ALL SELECT 'measurements_hourly', ts_hour, false FROM rolled_up
        WHERE ts_hour >= TIMESTAMPTZ '2022-03-11 12:30:00+00'
)
SELECT table_name, ts::DATE AS day, count(*) FILTER (given) AS rows_before,
    count(*) FILTER (NOT given) AS rows_kept, rows_kept AS rows_on_disk
FROM counted GROUP BY table_name, day
