WITH fetched AS (
    SELECT user_or_group_prefix, item_key, payload ->> 'itemType' AS item_type, deleted, tags
    FROM ({{readable_items}})
    JOIN ({{normalize_items}}) USING (record_id, user_or_group_prefix, item_key)
    QUALIFY row_number() OVER (
        PARTITION BY user_or_group_prefix, item_key ORDER BY item_version DESC, record_id DESC
    ) = 1
),
forms AS (
    FROM fetched
    UNION ALL BY NAME
    FROM stored_items ANTI JOIN fetched USING (user_or_group_prefix, item_key)
)
SELECT user_or_group_prefix, tag, count(DISTINCT item_key) AS works
FROM (SELECT *, unnest(tags) AS tag FROM forms)
WHERE NOT deleted AND item_type NOT IN ('attachment', 'note') AND tag <> ''
GROUP BY ALL
