WITH tag_sets AS MATERIALIZED (
    SELECT min(item_key) AS basket, tags
    FROM (
        SELECT item_key, list(tag ORDER BY tag) AS tags
        FROM ({{tag_uses}})
        WHERE tag_kind = 'automatic'
        GROUP BY item_key
    )
    GROUP BY tags
),
held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY tag) AS total
    FROM (SELECT basket, unnest(tags) AS tag FROM tag_sets)
),
premises AS (
    SELECT basket, a.tag AS first_tag, b.tag AS second_tag,
           count(*) OVER (PARTITION BY a.tag, b.tag) AS premise_baskets
    FROM held a JOIN held b USING (basket)
    WHERE a.tag < b.tag
    QUALIFY premise_baskets >= 3
),
rules AS (
    SELECT first_tag, second_tag, tag AS implied_tag, count(*) AS baskets, premise_baskets, total
    FROM premises JOIN held USING (basket)
    WHERE tag NOT IN (first_tag, second_tag)
    GROUP BY ALL
)
SELECT * EXCLUDE (total),
       baskets / premise_baskets AS confidence,
       baskets / premise_baskets * (SELECT count(*) FROM tag_sets) / total AS lift
FROM rules
WHERE baskets >= 3 AND baskets * 5000 >= (SELECT count(*) FROM tag_sets) AND confidence >= 0.5
