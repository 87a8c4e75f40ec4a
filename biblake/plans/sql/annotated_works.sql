-- The works with their creators as one text, and the texts of their notes.
SELECT work.* REPLACE (
           IF(creators IS NULL, NULL, coalesce(array_to_string(creators, ', '), '')) AS creators
       ),
       (SELECT string_agg(note.abstract_note, chr(10) ORDER BY note.item_key)
        FROM stored_items note
        WHERE note.parent_item = work.item_key AND note.item_type = 'note' AND NOT note.deleted
       ) AS notes
FROM ({{works}}) work
