SELECT user_or_group_prefix, collection_key,
       row_number() OVER (
           PARTITION BY user_or_group_prefix, collection_key
           ORDER BY creators NULLS LAST, title NULLS LAST, item_key
       ) AS entry_number,
       collection_name, item_key, creators, title, date, notes
FROM (SELECT *, unnest(list_distinct(collections)) AS collection_key FROM ({{annotated_works}}))
JOIN stored_collections USING (user_or_group_prefix, collection_key)
