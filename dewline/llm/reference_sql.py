"""Reference DuckDB SQL for the exact parts of the corpus reports. Not designed to scale."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, size, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
    )) AS phrase
    FROM items
), positions AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), stretches AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM positions
), phrases AS (
    SELECT doc_id, start, size, array_to_string(ahead[1:size], ' ') AS phrase
    FROM stretches, (SELECT DISTINCT size FROM items)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM phrases JOIN windows USING (size, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EDITED_TEXTS_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
pairs AS (
    SELECT *, length(text) AS n_chars,
        coalesce(lead(text) OVER by_id, first_value(text) OVER by_id) AS following_text
    FROM texts WINDOW by_id AS (ORDER BY doc_id)
)
SELECT doc_id, n_chars,
    sha256(left(text, n_chars - n_chars // 4) || left(following_text, n_chars // 4))
        AS edited_sha256
FROM pairs
"""
