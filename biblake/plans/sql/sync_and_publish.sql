WITH taken AS ({{listed_items}}),
{{sync_steps}}
SELECT * FROM (
    WITH stored_libraries AS (FROM new_libraries),
    stored_items AS (FROM new_items),
    stored_collections AS (FROM new_collections),
    stored_history AS (FROM new_history),
    counted AS (
        SELECT user_or_group_prefix AS prefix, IF(deleted, 'trashed', 'live') AS kind FROM stored_items
        UNION ALL SELECT user_or_group_prefix, 'item view' FROM ({{publish_item_rows}})
        UNION ALL SELECT user_or_group_prefix, 'bundled view' FROM ({{publish_bundled_rows}})
        UNION ALL SELECT user_or_group_prefix, 'activity' FROM ({{key_events}})
        UNION ALL SELECT user_or_group_prefix, 'other' FROM stored_libraries
        UNION ALL SELECT user_or_group_prefix, 'other' FROM stored_collections
        UNION ALL SELECT user_or_group_prefix, 'other' FROM stored_history
    )
    SELECT coalesce(prefix, 'all') AS user_or_group_prefix,
           count(*) FILTER (kind IN ('trashed', 'live')) AS total_items,
           count(*) FILTER (kind = 'live') AS non_deleted_items,
           count(*) FILTER (kind = 'item view') AS item_view_rows,
           count(*) FILTER (kind = 'bundled view') AS bundled_view_rows,
           count(*) FILTER (kind = 'activity') AS activity_rows
    FROM counted
    GROUP BY ROLLUP (prefix)
)
