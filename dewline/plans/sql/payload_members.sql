-- The last value of each top-level key, with its content as a string and as epoch seconds.
-- uses: gated_messages
SELECT message_id, e.key, e.type, e.value, e.value ->> '$' AS content,
    regexp_replace(content, '^[\s\pZ\x0b\x{feff}]+|[\s\pZ\x0b\x{feff}]+$', '', 'g') AS trimmed,
    CASE
        WHEN e.type IN ('ARRAY', 'OBJECT') THEN NULL
        WHEN e.type = 'BOOLEAN' THEN (content = 'true')::DOUBLE
        WHEN e.type = 'NULL' OR trimmed = '' THEN 0
        WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trimmed AS DOUBLE)
    END AS number
FROM gated_messages, json_each(document) AS e
WHERE dropped IS NULL AND json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY message_id, e.key ORDER BY e.id DESC) = 1
