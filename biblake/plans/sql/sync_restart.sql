WITH taken AS ({{listed_items}}),
{{sync_steps}}
SELECT h.user_or_group_prefix, synced, version_from, version_to,
       coalesce(len(modified), 0) AS modified_keys,
       coalesce(len(deleted.items), 0) AS deleted_keys,
       cursor_version,
       (SELECT count(*) FROM new_items t
        WHERE t.user_or_group_prefix = h.user_or_group_prefix) AS item_rows
FROM new_history h LEFT JOIN new_libraries USING (user_or_group_prefix)
