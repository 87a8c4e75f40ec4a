WITH item_events AS (
    SELECT item_key, pull_id, 1 AS step, item_version, record_id FROM ({{readable_items}})
    UNION ALL
    SELECT object_key, pull_id, 0, NULL, NULL FROM ({{listed_changes}}) WHERE change_kind = 'deleted_item'
),
deciding AS (
    SELECT item_key, last(record_id ORDER BY pull_id, step, item_version, record_id) AS record_id
    FROM item_events
    GROUP BY item_key
)
FROM stored_items ANTI JOIN deciding USING (item_key)
UNION ALL BY NAME
FROM ({{normalize_items}}) SEMI JOIN deciding USING (record_id)
