WITH item_events AS (
    SELECT user_or_group_prefix, item_key, version_to, action,
           min(synced) AS earliest,
           max(synced) AS latest,
           lag(action) OVER (
               PARTITION BY user_or_group_prefix, item_key ORDER BY version_to, action
           ) AS previous
    FROM ({{key_events}})
    GROUP BY user_or_group_prefix, item_key, version_to, action
)
SELECT user_or_group_prefix, item_key,
       min(earliest) AS first_synced,
       max(latest) AS last_synced,
       count(*) FILTER (action = 'modified') AS modifications,
       count(*) FILTER (action = 'deleted') AS deletions,
       count(*) FILTER (action = 'modified' AND previous = 'deleted') AS revivals,
       last(action ORDER BY version_to, action) AS last_action
FROM item_events
GROUP BY ALL
