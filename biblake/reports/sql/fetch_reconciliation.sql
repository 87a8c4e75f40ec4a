WITH listed AS (
    SELECT pull_id, change_kind AS object_kind, object_key, listed_version, true AS is_listed
    FROM ({{listed_changes}})
    WHERE change_kind <> 'deleted_item'
),
fetched (pull_id, object_kind, object_key, fetched_version) AS (
    SELECT pull_id, 'item', item_key, max(item_version) FROM ({{readable_items}}) GROUP BY ALL
    UNION ALL
    SELECT pull_id, 'collection', collection_key, max(collection_version)
    FROM ({{readable_collections}})
    GROUP BY ALL
)
SELECT pull_id, object_kind, object_key,
       CASE WHEN is_listed IS NULL THEN 'not_listed'
            WHEN fetched_version IS NULL THEN 'not_fetched'
            ELSE 'version_differs' END AS problem,
       listed_version, fetched_version
FROM listed FULL JOIN fetched USING (pull_id, object_kind, object_key)
WHERE (listed_version = fetched_version) IS NOT TRUE
