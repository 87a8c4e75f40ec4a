WITH uses (object_kind, object_key, user_or_group_prefix, side) AS (
    SELECT 'item', item_key, user_or_group_prefix, 'stored' FROM stored_items
    UNION ALL SELECT 'item', item_key, user_or_group_prefix, 'api' FROM api_items
    UNION ALL SELECT 'collection', collection_key, user_or_group_prefix, 'stored' FROM stored_collections
    UNION ALL SELECT 'collection', collection_key, user_or_group_prefix, 'api' FROM api_collections
)
SELECT object_kind, object_key, user_or_group_prefix,
       count(*) OVER (PARTITION BY object_kind, object_key) AS libraries,
       bool_or(side = 'stored') AS is_stored,
       bool_or(side = 'api') AS is_fetched
FROM uses
GROUP BY object_kind, object_key, user_or_group_prefix
QUALIFY libraries > 1
