WITH synced AS MATERIALIZED ({{incremental_sync}}),
compared AS (
    SELECT item_key,
           coalesce(later.user_or_group_prefix, earlier.user_or_group_prefix) AS user_or_group_prefix,
           CASE WHEN earlier.item_key IS NULL THEN 'insert'
                WHEN later.item_key IS NULL THEN 'delete'
                ELSE 'update' END AS change_kind,
           to_json(earlier) AS old_row,
           to_json(later) AS new_row
    FROM stored_items earlier FULL JOIN synced later USING (item_key)
)
SELECT item_key, user_or_group_prefix, change_kind,
       list_sort([
           name FOR name IN json_keys(new_row)
           IF change_kind = 'update' AND json_extract(old_row, name) <> json_extract(new_row, name)
       ]) AS changed_columns
FROM compared
WHERE old_row <> new_row
