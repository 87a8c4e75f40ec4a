-- Each key that a sync modified or deleted, once per sync and action.
SELECT DISTINCT user_or_group_prefix, synced, version_from, version_to, action, item_key
FROM (
    SELECT *, 'modified' AS action, unnest(modified) AS item_key FROM stored_history
    UNION ALL
    SELECT *, 'deleted', unnest(deleted.items) FROM stored_history
)
WHERE item_key IS NOT NULL
