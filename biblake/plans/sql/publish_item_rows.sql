SELECT user_or_group_prefix, name, creators, collection, parent_collections, tag,
       unnest(IF(len(t.automatic_tag) > 0, t.automatic_tag, [NULL])) AS automatic_tag,
       IF(t.automatic_tag IS NULL, NULL,
          coalesce(array_to_string(t.automatic_tag, ', '), '')) AS all_automatic_tags,
       t.* EXCLUDE (
           item_key, user_or_group_prefix, name, creators, collection, parent_collections, tag,
           automatic_tag
       )
FROM ({{tagged_rows}}) t
