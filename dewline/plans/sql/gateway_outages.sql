-- uses: message_documents
WITH reports AS (
    SELECT message_id, received_at,
        upper(regexp_replace(split_part(topic, '/', 2), '[^[:xdigit:]:]', '', 'g')) AS gateway_id,
        arg_max(e.value::VARCHAR, e.id) AS state
    FROM message_documents, json_each(document) AS e
    WHERE regexp_full_match(topic, 'sensor/[^/]*/gw_status') AND e.key = 'state'
    GROUP BY ALL
    HAVING state IN ('"online"', '"offline"')
)
SELECT message_id, gateway_id, received_at AS started,
    min(received_at) FILTER (state = '"online"')
        OVER (gateway ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended
FROM reports
WINDOW gateway AS (PARTITION BY gateway_id ORDER BY received_at, message_id)
QUALIFY state = '"offline"' AND lag(state) OVER gateway IS DISTINCT FROM state
