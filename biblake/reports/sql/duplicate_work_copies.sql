SELECT user_or_group_prefix, clean_doi, unnest(list_append(drop_keys, keep_key)) AS item_key,
       copies, keep_key
FROM ({{duplicate_works}})
