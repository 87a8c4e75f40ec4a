WITH filed AS (
    SELECT user_or_group_prefix, collection_key, collection_name, item_key,
           count(*) OVER (PARTITION BY user_or_group_prefix, collection_key) AS collection_works
    FROM ({{filings}}) JOIN stored_collections USING (user_or_group_prefix, collection_key)
)
SELECT user_or_group_prefix, collection_key, tag, collection_name,
       count(*) AS works,
       collection_works,
       count(*) / collection_works AS work_share
FROM filed JOIN ({{tag_uses}}) USING (user_or_group_prefix, item_key)
WHERE tag_kind = 'manual'
GROUP BY user_or_group_prefix, collection_key, tag, collection_name, collection_works
