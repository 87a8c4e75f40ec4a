WITH pulled AS (
    SELECT user_or_group_prefix,
           max(TRY_CAST(head_version AS INT))
               FILTER (regexp_full_match(head_version, '[0-9]{1,9}')) AS newest_head,
           max(started_at) AS last_pulled
    FROM api_pulls
    GROUP BY ALL
),
libraries AS (
    SELECT user_or_group_prefix AS prefix, coalesce(cursor_version, 0) AS cursor, newest_head, last_pulled
    FROM stored_libraries FULL JOIN pulled USING (user_or_group_prefix)
),
synced AS (SELECT user_or_group_prefix AS prefix, max(synced) AS last_synced FROM stored_history GROUP BY ALL)
SELECT prefix AS user_or_group_prefix,
       cursor AS cursor_version,
       newest_head,
       IF(newest_head < cursor, 0, newest_head::BIGINT - cursor) AS versions_behind,
       (SELECT count(DISTINCT item_key) FROM api_items
        WHERE api_items.user_or_group_prefix = prefix AND item_version > cursor) AS pending_items,
       last_synced,
       last_pulled,
       (last_pulled::DATE - last_synced::DATE)::INT AS days_behind
FROM libraries LEFT JOIN synced USING (prefix)
