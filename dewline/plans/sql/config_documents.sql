-- Every file with its content as JSON text, or null if that is not standard JSON.
SELECT *, CASE WHEN json_valid(raw) AND NOT regexp_matches(
    regexp_replace(raw, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN raw END AS document
FROM gateway_configs
