-- Each top-level member of each readable item record; its text is null if it is blank.
SELECT r.record_id,
       m.key AS member,
       CASE WHEN m.type = 'VARCHAR' THEN nullif(m.value ->> '$', '')
            WHEN m.type = 'NULL' OR m.value = 'false' THEN NULL
            WHEN TRY_CAST(m.value::VARCHAR AS DOUBLE) = 0 THEN NULL
            ELSE m.value ->> '$' END AS text
FROM ({{readable_items}}) r, json_each(r.payload) m
