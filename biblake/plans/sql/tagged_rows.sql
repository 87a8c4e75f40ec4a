-- One row per work, collection, path and tag; automatic_tag still holds the whole list.
WITH filed AS (
    SELECT item_key, collection_name, path
    FROM (SELECT item_key, unnest(list_distinct(collections)) AS collection_key FROM stored_items)
    JOIN stored_collections USING (collection_key)
    LEFT JOIN ({{collection_paths}}) USING (collection_key)
)
SELECT item_key,
       user_or_group_prefix,
       library_name AS name,
       creators,
       collection_name AS collection,
       concat(library_name, path) AS parent_collections,
       unnest(IF(len(tags) > 0, tags, [NULL])) AS tag,
       automatic_tags AS automatic_tag,
       notes,
       IF(contains(extra, ':'), '', extra) AS extra,
       title, abstract_note, publication_title, type, publisher, medium, number, volume, issue,
       work.pages, date, place, archive_location, language, doi, isbn, url, access_date,
       library_catalog
FROM ({{annotated_works}}) work
JOIN stored_libraries USING (user_or_group_prefix)
LEFT JOIN filed USING (item_key)
