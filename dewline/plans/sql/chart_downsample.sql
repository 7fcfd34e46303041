SELECT device_fk, time_bucket(INTERVAL 6 HOUR, ts) AS bucket_start, role, id, ts, temperature
FROM measurements, unnest(['first', 'last', 'min', 'max']) AS roles(role)
WHERE temperature IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_fk, bucket_start, role
    ORDER BY CASE role WHEN 'min' THEN temperature WHEN 'max' THEN -temperature END,
        if(role = 'last', -epoch_ms(ts), epoch_ms(ts)), if(role = 'last', -id, id)) = 1
