WITH files AS (FROM stored_items WHERE item_type = 'attachment' AND NOT deleted),
remarks AS (FROM stored_items WHERE item_type = 'note' AND NOT deleted),
below (item_key, kind, is_pdf) AS (
    SELECT parent_item, 'attachment', type = 'application/pdf' AND archive_location LIKE 'imported%'
    FROM files
    UNION ALL
    SELECT parent_item, 'note', false FROM remarks
    UNION ALL
    SELECT files.parent_item, 'note', false FROM remarks JOIN files ON files.item_key = remarks.parent_item
)
SELECT user_or_group_prefix, item_type,
       count(DISTINCT item_key) AS works,
       count(DISTINCT item_key) FILTER (kind = 'attachment') AS with_attachment,
       count(DISTINCT item_key) FILTER (is_pdf) AS with_stored_pdf,
       count(DISTINCT item_key) FILTER (kind = 'note') AS with_note,
       count(*) FILTER (kind = 'attachment') AS attachments,
       count(*) FILTER (kind = 'note') AS notes
FROM ({{works}}) LEFT JOIN below USING (item_key)
GROUP BY ALL
