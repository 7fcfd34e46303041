-- uses: config_documents, config_values
SELECT name, '$' AS path,
    if(document IS NULL OR json(document)::VARCHAR IN ('null', 'false', '""')
        OR try_cast(document AS DOUBLE) = 0, 'invalid_json', 'type') AS error
FROM config_documents
WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT name, path, CASE
    WHEN type IS NULL THEN if(required, 'required', NULL)
    WHEN json_type = 'integer' THEN if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND try_cast(value AS DOUBLE) % 1 = 0, NULL, 'type')
    WHEN json_type != replace(lower(type), 'varchar', 'string') THEN 'type'
    WHEN json_type = 'string' AND NOT list_contains(allowed, value ->> '$') THEN 'enum'
    END AS problem
FROM config_values
WHERE problem IS NOT NULL
