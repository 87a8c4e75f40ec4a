WITH state_rows (table_name, prefix, object_key, parent, item_type) AS (
    SELECT 'stored_items', user_or_group_prefix, item_key, parent_item, item_type FROM stored_items
    UNION ALL
    SELECT 'stored_collections', user_or_group_prefix, collection_key, parent_collection, NULL
    FROM stored_collections
    UNION ALL SELECT 'stored_libraries', user_or_group_prefix, '', NULL, NULL FROM stored_libraries
    UNION ALL SELECT 'stored_history', user_or_group_prefix, '', NULL, NULL FROM stored_history
),
checked AS (
    SELECT table_name, prefix, object_key,
           length(prefix) > 20 AS prefix_too_long,
           prefix NOT IN (SELECT user_or_group_prefix FROM stored_libraries) AS unknown_library,
           length(object_key) > 8 AS key_too_long,
           length(parent) > 8 AS parent_too_long,
           length(item_type) > 20 AS type_too_long,
           table_name = 'stored_items'
               AND parent NOT IN (SELECT item_key FROM stored_items) AS missing_parent,
           parent IS NOT NULL AND item_type NOT IN ('attachment', 'note') AS parent_not_allowed
    FROM state_rows
)
SELECT table_name, prefix AS user_or_group_prefix, object_key, rule_name, count(*) AS bad_rows
FROM (
    UNPIVOT checked
    ON COLUMNS(* EXCLUDE (table_name, prefix, object_key)) INTO NAME rule_name VALUE broken
)
WHERE broken
GROUP BY ALL
