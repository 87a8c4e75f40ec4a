WITH applying AS (SELECT * FROM ({{sync_plan}}) WHERE action = 'apply')
SELECT user_or_group_prefix, collection_key, parent_collection, collection_name
FROM stored_collections ANTI JOIN applying USING (user_or_group_prefix)
UNION ALL
SELECT applying.user_or_group_prefix, collection_key, parent_collection, collection_name
FROM applying
JOIN ({{fetched_collections}}) USING (pull_id)
JOIN ({{listed_changes}}) USING (pull_id)
WHERE change_kind = 'collection' AND object_key = collection_key
QUALIFY row_number() OVER (
    PARTITION BY pull_id, collection_key ORDER BY collection_version DESC, record_id DESC
) = 1
