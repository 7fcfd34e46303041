-- uses: classify_messages
SELECT count(*) FILTER (outcome = 'accepted') AS processed,
    count(*) FILTER (outcome = 'schema_invalid') AS invalid,
    count(*) FILTER (outcome NOT IN ('accepted', 'schema_invalid')) AS uncounted,
    count(*) AS messages
FROM classify_messages
