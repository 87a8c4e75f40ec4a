WITH versions AS (
    SELECT user_or_group_prefix, item_key, item_version AS valid_from, record_id,
           nullif(payload ->> 'itemType', '') AS item_type
    FROM ({{readable_items}})
    QUALIFY record_id = max(record_id) OVER (PARTITION BY user_or_group_prefix, item_key, item_version)
),
endings (user_or_group_prefix, item_key, version, kind) AS (
    SELECT user_or_group_prefix, item_key, valid_from, 'update' FROM versions
    UNION ALL
    SELECT user_or_group_prefix, unnest(payload ->> '$.items[*]'),
           TRY_CAST(last_modified_version AS INT), 'delete'
    FROM ({{readable_listings}})
    WHERE listing_kind = 'deleted' AND regexp_full_match(last_modified_version, '[0-9]{1,9}')
)
SELECT v.user_or_group_prefix, v.item_key, valid_from,
       min(version) AS valid_to,
       first(kind ORDER BY version, kind DESC) AS ended_by,
       record_id, item_type
FROM versions v
LEFT JOIN endings e
  ON e.user_or_group_prefix = v.user_or_group_prefix AND e.item_key = v.item_key AND version > valid_from
GROUP BY ALL
