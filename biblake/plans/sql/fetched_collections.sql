-- The readable collection records, with their parent and name.
SELECT * EXCLUDE (payload),
       CASE WHEN (payload -> 'parentCollection')::VARCHAR NOT IN ('""', 'false', '0')
            THEN payload ->> 'parentCollection' END AS parent_collection,
       payload ->> 'name' AS collection_name
FROM ({{readable_collections}})
