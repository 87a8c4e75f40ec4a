WITH fates AS (
    SELECT pull_id, user_or_group_prefix,
           CASE WHEN accounts IS NULL THEN 'purged'
                WHEN pull_id < max(pull_id) OVER (PARTITION BY user_or_group_prefix, since_version)
                     THEN 'superseded'
                WHEN since_version <> 0 AND since_version < coalesce(cursor_version, 0) THEN 'passed'
                ELSE 'kept' END AS fate
    FROM api_pulls
    LEFT JOIN ({{accessible_libraries}}) USING (user_or_group_prefix)
    LEFT JOIN ({{sync_outcomes}}) USING (user_or_group_prefix)
),
records AS (
    SELECT pull_id, record_id, 1 AS source FROM api_listings
    UNION SELECT pull_id, record_id, 2 FROM api_items
    UNION SELECT pull_id, record_id, 3 FROM api_collections
)
SELECT pull_id, user_or_group_prefix, fate,
       count(record_id) FILTER (fate = 'kept') AS kept_records,
       count(record_id) FILTER (fate IN ('superseded', 'passed')) AS archived_records
FROM fates LEFT JOIN records USING (pull_id)
GROUP BY ALL
