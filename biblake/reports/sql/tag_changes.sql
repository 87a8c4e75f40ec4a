WITH newest AS (
    SELECT record_id FROM ({{readable_items}})
    QUALIFY row_number() OVER (
        PARTITION BY user_or_group_prefix, item_key ORDER BY item_version DESC, record_id DESC
    ) = 1
),
fetched AS MATERIALIZED (FROM ({{normalize_items}}) SEMI JOIN newest USING (record_id)),
forms AS (
    SELECT 'old' AS side, * FROM stored_items SEMI JOIN fetched USING (user_or_group_prefix, item_key)
    UNION ALL BY NAME
    SELECT 'new' AS side, * FROM fetched SEMI JOIN stored_items USING (user_or_group_prefix, item_key)
),
one_sided AS (
    SELECT user_or_group_prefix, item_key, tag_kind, tag, min(side) AS only_in
    FROM (
        SELECT *, 'manual' AS tag_kind, unnest(tags) AS tag FROM forms
        UNION ALL
        SELECT *, 'automatic', unnest(automatic_tags) FROM forms
    )
    WHERE tag IS NOT NULL
    GROUP BY ALL
    HAVING min(side) = max(side)
)
SELECT user_or_group_prefix, tag_kind, tag,
       count(*) FILTER (only_in = 'new') AS gained,
       count(*) FILTER (only_in = 'old') AS lost
FROM one_sided
GROUP BY ALL
