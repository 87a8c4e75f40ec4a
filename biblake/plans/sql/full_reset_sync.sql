WITH stored_libraries AS (FROM stored_libraries LIMIT 0),
stored_items AS (FROM stored_items LIMIT 0)
SELECT * FROM ({{incremental_sync}})
