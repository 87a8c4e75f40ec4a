WITH taken AS ({{listed_items}}),
{{sync_steps}}
SELECT * FROM (
    WITH stored_libraries AS (FROM new_libraries),
    stored_items AS (FROM new_items),
    stored_collections AS (FROM new_collections)
    SELECT * EXCLUDE (item_key)
             REPLACE (IF(automatic_tag IS NULL, NULL,
                         coalesce(array_to_string(automatic_tag, E'\r\n'), '')) AS automatic_tag)
    FROM ({{tagged_rows}})
)
