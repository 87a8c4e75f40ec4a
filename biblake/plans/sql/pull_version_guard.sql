WITH headers AS (
    SELECT 'listing' AS kind, record_id, pull_id, last_modified_version FROM api_listings
    UNION SELECT 'item', record_id, pull_id, last_modified_version FROM api_items
    UNION SELECT 'collection', record_id, pull_id, last_modified_version FROM api_collections
)
SELECT pull_id,
       user_or_group_prefix,
       CASE WHEN regexp_full_match(head_version, '[0-9]{1,9}') THEN head_version::INT END AS head,
       count(record_id) AS records,
       count(record_id) FILTER ((last_modified_version = head_version) IS NOT TRUE) AS mismatches,
       CASE WHEN head IS NULL THEN 'bad_version'
            WHEN mismatches > 0 THEN 'torn'
            ELSE 'consistent' END AS verdict
FROM api_pulls LEFT JOIN headers USING (pull_id)
GROUP BY pull_id, user_or_group_prefix, head_version
