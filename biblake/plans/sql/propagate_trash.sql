SELECT item.item_key,
       item.user_or_group_prefix,
       item.parent_item,
       (item.deleted OR parent.deleted OR grandparent.deleted) IS TRUE AS deleted,
       CASE WHEN item.deleted THEN 'own'
            WHEN parent.deleted THEN 'parent'
            WHEN grandparent.deleted THEN 'grandparent' END AS cause
FROM stored_items item
LEFT JOIN stored_items parent ON parent.item_key = item.parent_item
LEFT JOIN stored_items grandparent ON grandparent.item_key = parent.parent_item
