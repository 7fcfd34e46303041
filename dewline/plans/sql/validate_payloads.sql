-- uses: gated_messages, payload_members
SELECT message_id, '$' AS field, 'type' AS error
FROM gated_messages
WHERE dropped IS NULL AND json_type(document) != 'OBJECT'
UNION ALL
SELECT message_id, key, CASE
    WHEN key IN ('rssi', 'temperature', 'humidity', 'pressure', 'accelX', 'accelY', 'accelZ',
            'voltage', 'txPower', 'movementCounter', 'measurementSequenceNumber', 'dataFormat')
        AND type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type'
    WHEN key IN ('gw_mac', 'id', 'data', 'coords') AND type != 'VARCHAR' THEN 'type'
    WHEN key = 'aoa' AND type != 'ARRAY' THEN 'type'
    WHEN key = 'gw_mac'
        AND NOT regexp_full_match(content, '([[:xdigit:]]{2}[:-]){5}[[:xdigit:]]{2}') THEN 'pattern'
    WHEN key IN ('ts', 'gwts') AND number IS NULL THEN 'time' END AS problem
FROM payload_members
WHERE problem IS NOT NULL
