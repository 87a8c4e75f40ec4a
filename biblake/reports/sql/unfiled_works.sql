WITH checked AS (
    SELECT item_key,
           count(known.collection_key)::INT AS known,
           list(filed.collection_key ORDER BY filed.collection_key)
               FILTER (known.collection_key IS NULL) AS strangers
    FROM ({{filings}}) filed
    LEFT JOIN stored_collections known USING (user_or_group_prefix, collection_key)
    GROUP BY item_key
)
SELECT item_key, user_or_group_prefix, title,
       CASE WHEN known IS NULL THEN 'unfiled'
            WHEN known = 0 THEN 'all_unknown'
            ELSE 'some_unknown' END AS problem,
       coalesce(known, 0) AS known_keys,
       coalesce(strangers, []) AS unknown_keys
FROM ({{works}}) LEFT JOIN checked USING (item_key)
WHERE known IS NULL OR strangers IS NOT NULL
