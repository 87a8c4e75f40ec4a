WITH above AS MATERIALIZED ({{collection_ancestors}}),
known AS (
    SELECT user_or_group_prefix, collection_key AS ancestor,
           bool_or(above.ancestor IS NOT DISTINCT FROM collection_key) AS on_cycle
    FROM above
    GROUP BY user_or_group_prefix, collection_key
)
SELECT user_or_group_prefix, collection_key, collection_name,
       CASE WHEN bool_or(on_cycle IS NULL) THEN 'missing_parent'
            WHEN bool_or(ancestor = collection_key) THEN 'in_cycle'
            ELSE 'below_cycle' END AS problem,
       min(ancestor) FILTER (on_cycle IS NOT FALSE) AS cause_key
FROM stored_collections
JOIN above USING (user_or_group_prefix, collection_key)
LEFT JOIN known USING (user_or_group_prefix, ancestor)
GROUP BY user_or_group_prefix, collection_key, collection_name
HAVING bool_and(ancestor IS NOT NULL)
