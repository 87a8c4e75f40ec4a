WITH compared AS (
    SELECT user_or_group_prefix, collection_key,
           CASE WHEN earlier.collection_key IS NULL THEN 'added'
                WHEN later.collection_key IS NULL THEN 'removed'
                ELSE concat_ws(
                    '_and_',
                    IF(earlier.collection_name IS DISTINCT FROM later.collection_name, 'renamed', NULL),
                    IF(earlier.parent_collection IS DISTINCT FROM later.parent_collection, 'moved', NULL)
                ) END AS change_kind,
           earlier.collection_name AS old_name,
           later.collection_name AS new_name,
           earlier.parent_collection AS old_parent,
           later.parent_collection AS new_parent
    FROM stored_collections earlier
    FULL JOIN ({{replace_collections}}) later USING (user_or_group_prefix, collection_key)
)
SELECT compared.*, count(item_key) AS works
FROM compared LEFT JOIN ({{filings}}) USING (user_or_group_prefix, collection_key)
WHERE change_kind <> ''
GROUP BY ALL
