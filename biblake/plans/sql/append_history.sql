SELECT * EXCLUDE (deleted),
       deleted.items AS deleted_items,
       deleted.collections AS deleted_collections,
       deleted.searches AS deleted_searches,
       deleted.tags AS deleted_tags
FROM (FROM stored_history UNION ALL BY NAME FROM ({{pulled_history}}))
