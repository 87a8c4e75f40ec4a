WITH taken AS ({{listed_items}}),
{{sync_steps}}
SELECT * FROM new_items
