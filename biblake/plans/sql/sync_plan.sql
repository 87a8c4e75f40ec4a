WITH libraries AS (
    SELECT user_or_group_prefix,
           coalesce(cursor_version, 0) AS since_version,
           accounts IS NOT NULL AS accessible
    FROM stored_libraries FULL JOIN ({{accessible_libraries}}) USING (user_or_group_prefix)
),
chosen AS (
    SELECT user_or_group_prefix, since_version, accessible, max(pull_id) FILTER (accessible) AS pull_id
    FROM libraries LEFT JOIN api_pulls USING (user_or_group_prefix, since_version)
    GROUP BY ALL
)
SELECT chosen.user_or_group_prefix,
       since_version,
       pull_id,
       head,
       CASE WHEN NOT accessible THEN 'purge'
            WHEN pull_id IS NULL THEN 'no_pull'
            WHEN verdict <> 'consistent' THEN 'retry_later'
            WHEN head = since_version THEN 'up_to_date'
            ELSE 'apply' END AS action
FROM chosen LEFT JOIN ({{pull_version_guard}}) USING (pull_id)
