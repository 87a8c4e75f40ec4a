WITH sizes AS (
    SELECT item_key, count(*) AS bundled, sum(greatest(len(automatic_tag), 1))::BIGINT AS spread
    FROM ({{tagged_rows}})
    GROUP BY item_key
)
SELECT user_or_group_prefix,
       count(item_key) AS total_items,
       count(*) FILTER (NOT deleted) AS non_deleted_items,
       count(spread) AS works,
       coalesce(sum(spread), 0)::BIGINT AS item_view_rows,
       coalesce(sum(bundled), 0)::BIGINT AS bundled_view_rows,
       first(item_key ORDER BY spread DESC, item_key) FILTER (spread > 0) AS largest_item,
       max(spread) AS largest_item_rows
FROM stored_libraries
LEFT JOIN stored_items USING (user_or_group_prefix)
LEFT JOIN sizes USING (item_key)
GROUP BY ALL
