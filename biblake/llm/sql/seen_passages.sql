WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS i
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT doc_id, i, word, whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen
    FROM windows
),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY i ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(i) AS n_words, count(i) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
