-- uses: classify_messages
SELECT date_trunc('minute', received_at) AS minute_start, outcome, count(*) AS messages,
    sum(octet_length(payload))::BIGINT AS payload_bytes,
    (sum(count(*)) OVER (PARTITION BY outcome ORDER BY minute_start))::BIGINT AS messages_total
FROM gateway_messages JOIN classify_messages USING (message_id)
GROUP BY minute_start, outcome
