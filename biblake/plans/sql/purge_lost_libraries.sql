WITH state_rows AS (
    SELECT 'stored_libraries' AS table_name, user_or_group_prefix FROM stored_libraries
    UNION ALL SELECT 'stored_items', user_or_group_prefix FROM stored_items
    UNION ALL SELECT 'stored_collections', user_or_group_prefix FROM stored_collections
    UNION ALL SELECT 'stored_history', user_or_group_prefix FROM stored_history
)
SELECT table_name, user_or_group_prefix, count(*) AS rows_before, count(accounts) AS rows_after
FROM state_rows LEFT JOIN ({{accessible_libraries}}) USING (user_or_group_prefix)
GROUP BY ALL
