-- uses: config_documents
SELECT name, raw,
    CASE WHEN document IS NULL THEN 'unparsable'
        WHEN json_type(document) = 'VARCHAR' THEN 'string'
        WHEN json_type(document) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(document)) END AS root_type,
    if(root_type = 'object', list_unique(json_keys(document)), NULL)::INT AS key_count
FROM config_documents
