SELECT user_or_group_prefix,
       date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS records,
       count(DISTINCT item_key) AS distinct_items,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (json_type(TRY_CAST(payload AS JSON)) IS DISTINCT FROM 'OBJECT') AS unreadable
FROM (SELECT DISTINCT * FROM api_items)
GROUP BY ALL
