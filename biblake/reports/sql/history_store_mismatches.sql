WITH logged AS (
    SELECT user_or_group_prefix, item_key,
           max(version_to) FILTER (action = 'modified') AS last_modified,
           max(version_to) FILTER (action = 'deleted') AS last_deleted,
           last(action ORDER BY version_to, action) = 'modified' AS expected
    FROM ({{key_events}})
    GROUP BY ALL
)
SELECT user_or_group_prefix, item_key,
       CASE WHEN expected IS NULL THEN 'not_logged'
            WHEN expected THEN 'not_stored'
            ELSE 'not_removed' END AS problem,
       last_modified, last_deleted
FROM logged FULL JOIN stored_items USING (user_or_group_prefix, item_key)
WHERE expected IS DISTINCT FROM (stored_items.item_key IS NOT NULL)
