WITH paused AS (
    SELECT *,
           edited_at - lag(edited_at) OVER (PARTITION BY user_or_group_prefix ORDER BY edited_at)
               > INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT user_or_group_prefix, item_key, edited_at FROM ({{edited_records}}))
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause)
               OVER (PARTITION BY user_or_group_prefix ORDER BY edited_at) AS session
    FROM paused
)
SELECT user_or_group_prefix,
       min(edited_at) AS session_start,
       max(edited_at) AS session_end,
       count(*) AS edits,
       count(DISTINCT item_key) AS distinct_items
FROM numbered
GROUP BY user_or_group_prefix, session
