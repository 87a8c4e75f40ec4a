-- The readable item records that carry a valid time of editing.
SELECT *, try_strptime(payload ->> 'dateModified', '%Y-%m-%dT%H:%M:%SZ') AS edited_at
FROM ({{readable_items}})
WHERE strftime(edited_at, '%Y-%m-%dT%H:%M:%SZ') = (payload ->> 'dateModified')
