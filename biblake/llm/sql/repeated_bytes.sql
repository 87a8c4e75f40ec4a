-- Bytes are handled as pairs of hex digits.
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
positions AS (
    SELECT doc_id, i, substr(digits, 2 * i + 1, 200) AS ahead
    FROM (SELECT *, unnest(range(strlen(digits) // 2)) AS i FROM texts)
),
judged AS (
    SELECT doc_id, i, left(ahead, 2) AS byte,
        strlen(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, i) > 1 AS seen
    FROM positions
),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY i ROWS 99 PRECEDING) AS removed
    FROM judged
),
opened AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY i) AS opens
    FROM marked
)
SELECT doc_id, count(i) AS n_bytes, count(i) FILTER (removed) AS n_removed,
    count(i) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN opened USING (doc_id)
GROUP BY doc_id
