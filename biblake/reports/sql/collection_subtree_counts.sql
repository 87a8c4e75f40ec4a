WITH subtrees AS (
    SELECT user_or_group_prefix, ancestor AS top, collection_key FROM ({{collection_ancestors}})
    UNION
    SELECT user_or_group_prefix, collection_key, collection_key FROM stored_collections
)
SELECT user_or_group_prefix,
       top AS collection_key,
       count(DISTINCT subtrees.collection_key) - 1 AS subcollections,
       count(item_key) FILTER (subtrees.collection_key = top) AS direct_works,
       count(DISTINCT item_key) AS subtree_works
FROM subtrees LEFT JOIN ({{filings}}) USING (user_or_group_prefix, collection_key)
GROUP BY user_or_group_prefix, top
HAVING bool_or(subtrees.collection_key = top)
