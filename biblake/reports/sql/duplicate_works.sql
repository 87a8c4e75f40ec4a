WITH fullness AS (SELECT item_key, count(value) AS filled FROM ({{field_values}}) GROUP BY ALL)
SELECT user_or_group_prefix, clean_doi,
       count(*) AS copies,
       first(item_key ORDER BY filled DESC, item_key) AS keep_key,
       list_sort(list(item_key ORDER BY filled DESC, item_key)[2:]) AS drop_keys,
       list_sort(list_distinct(flatten(list(coalesce(tags, []))))) AS merged_tags,
       list_sort(list_distinct(flatten(list(coalesce(collections, []))))) AS merged_collections
FROM ({{identified_works}}) JOIN fullness USING (item_key)
WHERE clean_doi IS NOT NULL
GROUP BY user_or_group_prefix, clean_doi
HAVING count(*) > 1
