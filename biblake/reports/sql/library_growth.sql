WITH syncs AS (
    SELECT user_or_group_prefix, version_to, max(synced) AS synced FROM stored_history GROUP BY ALL
),
presence AS (
    SELECT s.user_or_group_prefix, s.version_to, s.synced, item_key,
           last(action ORDER BY e.version_to, action) = 'modified' AS after_sync,
           last(action ORDER BY e.version_to, action)
               FILTER (e.version_to < s.version_to) = 'modified' AS before_sync
    FROM syncs s
    LEFT JOIN ({{key_events}}) e
      ON e.user_or_group_prefix = s.user_or_group_prefix AND e.version_to <= s.version_to
    GROUP BY ALL
)
SELECT user_or_group_prefix, version_to, synced,
       count(*) FILTER (after_sync AND before_sync IS NOT TRUE) AS added,
       count(*) FILTER (before_sync AND NOT after_sync) AS removed,
       count(*) FILTER (after_sync) AS items_after
FROM presence
GROUP BY ALL
