-- uses: classify_messages, parse_payloads
WITH timed AS (
    SELECT *, try(epoch_ms(trunc((coalesce(ts, gwts) + 7200) * 1000)::BIGINT)) AS moment
    FROM parse_payloads JOIN classify_messages USING (message_id)
    WHERE outcome = 'accepted'
)
SELECT message_id,
    CASE WHEN ts IS NOT NULL THEN 'ts' WHEN gwts IS NOT NULL THEN 'gwts' ELSE 'none' END
        AS time_source,
    CASE WHEN year(moment) BETWEEN 1000 AND 9999 THEN moment AT TIME ZONE 'UTC' END AS ts
FROM timed
