WITH entries AS (
    SELECT 'tag' AS kind, * FROM tag_names UNION ALL SELECT 'gateway', * FROM gateway_names
), cleaned AS (
    SELECT * REPLACE (regexp_replace(upper(mac), '[^0-9A-F]', '', 'g') AS mac) FROM entries
)
SELECT kind, mac, arg_max(name, entry_no) AS name, count(*) AS entries
FROM cleaned
WHERE mac != ''
GROUP BY kind, mac
