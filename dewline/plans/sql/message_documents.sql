-- Every message with its payload as JSON text, or null if that is not standard JSON.
WITH decoded AS (
    -- DuckDB turns bad bytes into '?', so real question marks are first escaped out of the way.
    SELECT *, coalesce(try(decode(payload)), replace(decode(unhex(replace(replace(
        regexp_replace(hex(payload), '(..)', '\1 ', 'g'), '3F ', hex('\u003f')), ' ', '')),
        'replace'), '?', chr(65533))) AS text
    FROM gateway_messages
)
-- DuckDB also accepts NaN, infinities and trailing commas.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) AND NOT regexp_matches(
    regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN text END AS document
FROM decoded
