WITH works AS MATERIALIZED ({{works}}),
searches AS (
    SELECT search_text
    FROM (SELECT unnest(list_distinct(tags)) AS search_text FROM works)
    GROUP BY search_text
    ORDER BY count(*) DESC, search_text
    LIMIT 20
),
search_terms AS (
    SELECT DISTINCT search_text, lower(unnest(regexp_extract_all(search_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM searches
),
texts AS (
    SELECT item_key, unnest([title, abstract_note]) AS text FROM works
    UNION ALL
    SELECT parent_item, abstract_note
    FROM stored_items
    WHERE item_type = 'note' AND NOT deleted AND parent_item IN (SELECT item_key FROM works)
),
postings AS (
    SELECT item_key, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS holders
    FROM (
        SELECT item_key,
               lower(unnest(regexp_extract_all(
                   regexp_replace(text, '<[^>]*>', ' ', 'g'), '[\p{L}\p{Nd}]+'
               ))) AS term
        FROM texts
    )
    GROUP BY item_key, term
),
scores AS (
    SELECT search_text, item_key,
           sum((1 + ln(occurrences)) * ln(1 + (SELECT count(*) FROM works) / holders)) AS score
    FROM search_terms JOIN postings USING (term)
    GROUP BY search_text, item_key
)
SELECT search_text,
       row_number() OVER (
           PARTITION BY search_text ORDER BY round(score, 6) DESC, item_key
       )::INT AS hit_rank,
       item_key, title, score
FROM scores JOIN works USING (item_key)
QUALIFY hit_rank <= 10
