-- The history row of each pull that the next sync applies.
WITH changed AS (
    SELECT pull_id, list(object_key ORDER BY object_key) AS modified
    FROM ({{listed_changes}})
    WHERE change_kind = 'item'
    GROUP BY pull_id
),
removed AS (
    SELECT pull_id,
           list_sort(list_distinct(flatten(list(payload ->> '$.items[*]')))) AS items,
           list_sort(list_distinct(flatten(list(payload ->> '$.collections[*]')))) AS collections,
           list_sort(list_distinct(flatten(list(payload ->> '$.searches[*]')))) AS searches,
           list_sort(list_distinct(flatten(list(payload ->> '$.tags[*]')))) AS tags
    FROM ({{readable_listings}})
    WHERE listing_kind = 'deleted'
    GROUP BY pull_id
)
SELECT plan.user_or_group_prefix,
       started_at AS synced,
       plan.since_version AS version_from,
       head AS version_to,
       coalesce(modified, []) AS modified,
       struct_pack(
           items := coalesce(items, []),
           collections := coalesce(collections, []),
           searches := coalesce(searches, []),
           tags := coalesce(tags, [])
       ) AS deleted
FROM ({{sync_plan}}) plan
JOIN api_pulls USING (pull_id)
LEFT JOIN changed USING (pull_id)
LEFT JOIN removed USING (pull_id)
WHERE action = 'apply'
