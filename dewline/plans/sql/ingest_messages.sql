-- uses: classify_messages, conform_measurements
SELECT message_id, outcome, CASE
    WHEN outcome != 'accepted' THEN outcome
    WHEN status IS NULL THEN 'bad_timestamp'
    WHEN status != 'ok' THEN status END AS reason
FROM classify_messages LEFT JOIN conform_measurements USING (message_id)
