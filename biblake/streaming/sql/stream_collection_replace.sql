WITH fetched AS MATERIALIZED ({{fetched_collections}}),
newest AS (
    SELECT user_or_group_prefix, max(pull_id) AS pull_id
    FROM (FROM fetched UNION ALL BY NAME FROM ({{readable_listings}}) WHERE listing_kind = 'collections')
    GROUP BY ALL
)
(
    SELECT user_or_group_prefix, collection_key, parent_collection, collection_name, pull_id
    FROM fetched JOIN newest USING (user_or_group_prefix, pull_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_or_group_prefix, collection_key
        ORDER BY collection_version DESC, record_id DESC
    ) = 1
)
UNION ALL BY NAME
FROM stored_collections ANTI JOIN newest USING (user_or_group_prefix)
