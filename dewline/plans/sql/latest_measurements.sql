-- uses: measurements_calculated
SELECT c.*
FROM (SELECT device_fk, device_id, max(ts) AS ts FROM measurements_calculated GROUP BY ALL) newest
JOIN measurements_calculated c ON c.ts = newest.ts AND upper(c.device_id) = upper(newest.device_id)
