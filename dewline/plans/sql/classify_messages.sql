-- uses: gated_messages, validate_payloads
SELECT message_id, CASE
    WHEN dropped IS NOT NULL THEN dropped
    WHEN message_id IN (SELECT message_id FROM validate_payloads) THEN 'schema_invalid'
    WHEN len(string_split(topic, '/')) < 3 THEN 'short_topic'
    ELSE 'accepted' END AS outcome
FROM gated_messages
