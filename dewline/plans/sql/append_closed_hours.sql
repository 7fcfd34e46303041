-- uses: hourly_rollup
SELECT * FROM measurements_hourly
UNION ALL BY NAME
SELECT * FROM hourly_rollup ANTI JOIN measurements_hourly USING (ts_hour, device_fk)
