WITH mentions AS (
    SELECT pull_id, record_id,
           unnest(json_keys(payload)) AS item_key,
           generate_subscripts(json_keys(payload), 1) AS place
    FROM ({{readable_listings}})
    WHERE listing_kind = 'items'
),
turns AS (
    SELECT pull_id, item_key,
           row_number() OVER (PARTITION BY pull_id ORDER BY min([record_id, place])) AS turn
    FROM mentions
    GROUP BY pull_id, item_key
),
taken AS (FROM turns WHERE turn <= 10),
per_pull AS (
    SELECT pull_id, count(*) AS listed, list(item_key ORDER BY turn) FILTER (turn <= 10) AS keys
    FROM turns
    GROUP BY pull_id
),
{{sync_steps}}
SELECT o.user_or_group_prefix, outcome,
       coalesce(listed, 0) AS listed_keys,
       coalesce(keys, []) AS taken_keys,
       listed_keys - len(taken_keys) AS skipped_keys,
       cursor_version,
       (SELECT count(*) FROM new_items t
        WHERE t.user_or_group_prefix = o.user_or_group_prefix) AS item_rows
FROM outcomes o
LEFT JOIN per_pull USING (pull_id)
LEFT JOIN new_libraries USING (user_or_group_prefix)
WHERE outcome IN ('committed', 'rolled_back')
