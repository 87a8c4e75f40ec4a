WITH listed AS (
    SELECT pull_id, item_key, min(fetched_at) AS listed_at
    FROM (
        SELECT *, unnest(json_keys(payload)) AS item_key
        FROM ({{readable_listings}})
        WHERE listing_kind = 'items'
    )
    GROUP BY ALL
),
waits AS (
    SELECT pull_id, item_key,
           min(epoch_us(fetched_at) - epoch_us(listed_at)) FILTER (fetched_at >= listed_at) AS wait
    FROM listed LEFT JOIN ({{readable_items}}) USING (pull_id, item_key)
    GROUP BY ALL
)
SELECT pull_id,
       count(*) AS listed_keys,
       count(*) FILTER (wait <= 600000000) AS on_time,
       count(*) FILTER (wait > 600000000) AS delayed,
       count(*) FILTER (wait IS NULL) AS unfetched,
       max(wait) AS longest_lag
FROM waits
GROUP BY pull_id
