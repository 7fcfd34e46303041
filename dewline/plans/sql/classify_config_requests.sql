WITH stems AS (
    SELECT DISTINCT *,
        if(ends_with(url_segment, '.json'), regexp_replace(url_segment, '\.json', ''), NULL)
            AS stem,
        regexp_replace(upper(stem), '[^0-9A-F]', '', 'g') AS digits
    FROM config_requests
)
SELECT request_id,
    nullif(CASE WHEN header_mac != '' THEN regexp_replace(upper(header_mac), '[^0-9A-F]', '', 'g')
        WHEN length(digits) = 12 THEN digits END, '') AS mac,
    if(length(digits) = 12, NULL, stem) AS url_name,
    regexp_full_match(url_name, '[A-Za-z0-9_-]+') IS TRUE AS name_usable
FROM stems
