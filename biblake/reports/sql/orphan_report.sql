WITH RECURSIVE below AS (
    SELECT item_key, parent_item AS missing_key, 1 AS depth
    FROM stored_items
    WHERE parent_item NOT IN (SELECT item_key FROM stored_items)
    UNION ALL
    SELECT child.item_key, missing_key, depth + 1
    FROM below JOIN stored_items child ON child.parent_item = below.item_key
)
SELECT item_key, user_or_group_prefix, item_type, title, deleted, parent_item, missing_key, depth
FROM below JOIN stored_items USING (item_key)
