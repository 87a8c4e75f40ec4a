WITH pages AS ({{readable_listings}}),
mentions AS (
    SELECT pull_id,
           rtrim(listing_kind, 's') AS change_kind,
           m.key AS object_key,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(m.value AS BIGINT) END AS version
    FROM pages, json_each(payload) m
    WHERE listing_kind IN ('items', 'collections')
    UNION ALL
    SELECT pull_id, 'deleted_item', unnest(payload ->> '$.items[*]'), NULL
    FROM pages
    WHERE listing_kind = 'deleted'
)
SELECT pull_id, change_kind, object_key, max(version) AS listed_version
FROM mentions
WHERE object_key IS NOT NULL
GROUP BY ALL
