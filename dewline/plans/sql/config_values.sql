-- One row per document and rule that applies to it, with the document's value, if any.
-- uses: config_documents
WITH objects AS (
    SELECT * FROM config_documents WHERE json_type(document) = 'OBJECT'
), top AS (
    SELECT name, e.key AS path, e.type, e.value
    FROM objects, json_each(document) AS e
    WHERE NOT contains(e.key, '.')
    QUALIFY row_number() OVER (PARTITION BY name, e.key ORDER BY e.id DESC) = 1
), nested AS (
    SELECT name, top.path || '.' || e.key AS path, e.type, e.value
    FROM top, json_each(top.value) AS e
    WHERE top.type = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY name, top.path, e.key ORDER BY e.id DESC) = 1
)
SELECT o.name, r.*, m.type, m.value
FROM objects o
JOIN config_rules r ON NOT contains(r.path, '.') OR EXISTS (
    FROM top WHERE top.name = o.name AND top.path = split_part(r.path, '.', 1) AND type = 'OBJECT')
LEFT JOIN (FROM top UNION ALL FROM nested) m ON m.name = o.name AND m.path = r.path
