-- uses: append_closed_hours as rolled_up, uncompacted
WITH sizes(step_no, step, earlier, remaining) AS (VALUES
    (1, 'append_closed_hours',
        (SELECT count(*) FROM measurements_hourly), (SELECT count(*) FROM rolled_up)),
    (2, 'compact_raw', (SELECT count(*) FROM measurements), (SELECT count(*) FROM uncompacted)),
    (3, 'expire_raw', (SELECT count(*) FROM uncompacted),
        (SELECT count(*) FROM uncompacted WHERE ts >= TIMESTAMPTZ '2023-03-11 12:30:00+00')),
    (4, 'expire_hourly', (SELECT count(*) FROM rolled_up),
        (SELECT count(*) FROM rolled_up WHERE ts_hour >= TIMESTAMPTZ '2022-03-11 12:30:00+00'))
)
SELECT step_no, step, abs(earlier - remaining) AS affected, remaining FROM sizes
