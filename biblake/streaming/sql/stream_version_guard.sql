WITH arrivals AS (
    SELECT pull_id, max(fetched_at) AS fetched_at
    FROM (FROM api_listings UNION ALL BY NAME FROM api_items UNION ALL BY NAME FROM api_collections)
    GROUP BY ALL
)
SELECT user_or_group_prefix,
       count(*) AS seen_pulls,
       count(*) FILTER (verdict <> 'consistent') AS failed_pulls,
       max(head) FILTER (verdict = 'consistent') AS safe_version,
       max(fetched_at) AS last_fetched
FROM ({{pull_version_guard}}) JOIN arrivals USING (pull_id)
GROUP BY ALL
