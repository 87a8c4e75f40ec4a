SELECT * EXCLUDE (item_key)
         REPLACE (IF(automatic_tag IS NULL, NULL,
                     coalesce(array_to_string(automatic_tag, ', '), '')) AS automatic_tag)
FROM ({{tagged_rows}})
