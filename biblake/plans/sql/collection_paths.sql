WITH RECURSIVE chains AS (
    SELECT collection_key, user_or_group_prefix, [collection_key] AS keys, ', ' || collection_name AS path
    FROM stored_collections
    WHERE parent_collection IS NULL
    UNION ALL
    SELECT child.collection_key,
           child.user_or_group_prefix,
           list_append(keys, child.collection_key),
           path || ', ' || child.collection_name
    FROM chains JOIN stored_collections child ON child.parent_collection = chains.collection_key
    WHERE NOT list_contains(keys, child.collection_key)
)
SELECT collection_key, user_or_group_prefix, keys[1] AS root_key, len(keys)::INT AS depth, path
FROM chains
