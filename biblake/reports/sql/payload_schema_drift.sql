SELECT item_type,
       member_name,
       CASE WHEN member_name IN (SELECT base_field FROM api_fields) THEN 'field'
            WHEN member_name IN (SELECT field_name FROM api_fields) THEN 'alias'
            WHEN member_name IN (
                'key', 'itemType', 'parentItem', 'deleted', 'tags', 'collections', 'creators',
                'filename', 'linkMode', 'note', 'contentType'
            ) THEN 'structure'
            ELSE 'ignored' END AS member_class,
       records,
       filled
FROM (
    SELECT coalesce(payload ->> 'itemType', '') AS item_type,
           member AS member_name,
           count(*) AS records,
           count(text) AS filled
    FROM ({{readable_items}}) JOIN ({{item_members}}) USING (record_id)
    GROUP BY ALL
)
