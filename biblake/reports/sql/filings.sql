-- Each work once per distinct collection key that it lists.
SELECT *, unnest(list_distinct(collections)) AS collection_key FROM ({{works}})
