WITH filled AS (SELECT * FROM ({{item_members}}) WHERE text IS NOT NULL),
plain AS (SELECT record_id, map_from_entries(list((member, text))) AS own FROM filled GROUP BY ALL),
strongest AS (
    SELECT record_id,
           coalesce(base_field, member) AS field,
           arg_max(text, coalesce(alias_rank, 0)) AS text
    FROM filled LEFT JOIN api_fields ON member = field_name
    GROUP BY ALL
),
aliased AS (SELECT record_id, map_from_entries(list((field, text))) AS folded FROM strongest GROUP BY ALL),
records AS (
    SELECT *,
           coalesce(own['itemType'] IN ('attachment', 'note'), false) AS is_child,
           IF(is_child, own, folded) AS fields,
           (payload -> '$.tags[*]') AS all_tags
    FROM ({{readable_items}})
    LEFT JOIN plain USING (record_id)
    LEFT JOIN aliased USING (record_id)
)
SELECT record_id,
       records.item_key,
       IF(is_child, own['parentItem'], NULL) AS parent_item,
       user_or_group_prefix,
       own['deleted'] IS NOT NULL AS deleted,
       own['itemType'] AS item_type,
       CASE WHEN NOT is_child THEN [
           coalesce(array_to_string([
               (part ->> '$')
               FOR part IN json_extract(creator, ['name', 'lastName', 'firstName'])
               IF part::VARCHAR NOT IN ('null', '""', 'false', '0')
           ], ', '), '')
           FOR creator IN json_extract(payload, '$.creators[*]')
       ] END AS creators,
       (payload ->> '$.collections[*]') AS collections,
       list_sort([
           (tag ->> 'tag') FOR tag IN all_tags IF json_extract(tag, 'type') IS DISTINCT FROM '1'
       ]) AS tags,
       list_sort([
           (tag ->> 'tag') FOR tag IN all_tags IF json_extract(tag, 'type') = '1'
       ]) AS automatic_tags,
       fields['title'] AS title,
       fields[IF(is_child, 'note', 'abstractNote')] AS abstract_note,
       fields['publicationTitle'] AS publication_title,
       fields[IF(is_child, 'contentType', 'type')] AS type,
       fields['publisher'] AS publisher,
       fields['medium'] AS medium,
       fields['number'] AS number,
       fields['volume'] AS volume,
       fields['issue'] AS issue,
       fields['pages'] AS pages,
       fields['date'] AS date,
       fields[IF(is_child, 'filename', 'place')] AS place,
       fields[IF(is_child, 'linkMode', 'archiveLocation')] AS archive_location,
       fields['language'] AS language,
       fields['DOI'] AS doi,
       fields['ISBN'] AS isbn,
       links.url,
       fields['accessDate'] AS access_date,
       fields['libraryCatalog'] AS library_catalog,
       fields['extra'] AS extra
FROM records JOIN ({{backfill_urls}}) links USING (record_id)
