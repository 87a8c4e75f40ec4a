WITH taken AS ({{listed_items}}),
{{sync_steps}}
SELECT o.user_or_group_prefix, outcome, library_name, cursor_version,
       (SELECT count(*) FROM new_items t
        WHERE t.user_or_group_prefix = o.user_or_group_prefix) AS item_rows,
       (SELECT count(*) FROM new_collections t
        WHERE t.user_or_group_prefix = o.user_or_group_prefix) AS collection_rows,
       (SELECT count(*) FROM new_history t
        WHERE t.user_or_group_prefix = o.user_or_group_prefix) AS history_rows
FROM outcomes o LEFT JOIN new_libraries USING (user_or_group_prefix)
