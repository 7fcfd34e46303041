-- uses: classify_messages
SELECT time_bucket(INTERVAL 15 SECOND, received_at) - to_seconds(back) AS window_start,
    window_start + INTERVAL 60 SECOND AS window_end,
    count(*) FILTER (outcome = 'accepted') AS processed,
    count(*) FILTER (outcome = 'schema_invalid') AS invalid,
    processed / 60 AS processed_per_second, invalid / 60 AS invalid_per_second
FROM gateway_messages JOIN classify_messages USING (message_id),
    unnest([0, 15, 30, 45]) AS steps(back)
GROUP BY window_start
HAVING processed + invalid > 0
