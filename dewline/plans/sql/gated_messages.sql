-- uses: message_documents
SELECT *, CASE
    WHEN octet_length(payload) > 8192 THEN 'oversize'
    WHEN NOT starts_with(topic, 'sensor/') THEN 'foreign_topic'
    WHEN ends_with(topic, 'gw_status') THEN 'status_topic'
    WHEN document IS NULL THEN 'malformed_json' END AS dropped
FROM message_documents
