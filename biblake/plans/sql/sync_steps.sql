-- The steps of one sync, as entries of a WITH clause that has defined `taken` (pull_id, item_key).
accessible AS MATERIALIZED ({{accessible_libraries}}),
plan AS MATERIALIZED ({{sync_plan}}),
applying AS (SELECT pull_id, user_or_group_prefix, head FROM plan WHERE action = 'apply'),
deletions AS MATERIALIZED (
    SELECT user_or_group_prefix, object_key AS item_key
    FROM applying JOIN ({{listed_changes}}) USING (pull_id)
    WHERE change_kind = 'deleted_item'
),
upserts AS MATERIALIZED (
    SELECT pull_id, shaped.* REPLACE (applying.user_or_group_prefix AS user_or_group_prefix)
    FROM applying
    JOIN api_items USING (pull_id)
    JOIN taken USING (pull_id, item_key)
    JOIN ({{normalize_items}}) shaped ON shaped.record_id = api_items.record_id
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, shaped.item_key ORDER BY item_version DESC, shaped.record_id DESC
    ) = 1
),
own_rows AS MATERIALIZED (
    FROM stored_items
    SEMI JOIN applying USING (user_or_group_prefix)
    ANTI JOIN deletions USING (user_or_group_prefix, item_key)
    ANTI JOIN upserts USING (user_or_group_prefix, item_key)
    UNION ALL BY NAME FROM upserts
),
committed AS MATERIALIZED (
    FROM applying
    WHERE user_or_group_prefix NOT IN (
        SELECT item.user_or_group_prefix
        FROM own_rows item
        LEFT JOIN own_rows parent
          ON parent.user_or_group_prefix = item.user_or_group_prefix
         AND parent.item_key = item.parent_item
        WHERE length(item.item_key) > 8
           OR length(item.item_type) > 20
           OR (item.parent_item IS NOT NULL AND parent.item_key IS NULL)
    )
),
winners AS (
    SELECT * EXCLUDE (pull_id, record_id)
    FROM upserts SEMI JOIN committed USING (user_or_group_prefix)
    QUALIFY pull_id = max(pull_id) OVER (PARTITION BY item_key)
),
merged AS MATERIALIZED (
    FROM stored_items
    SEMI JOIN accessible USING (user_or_group_prefix)
    ANTI JOIN (FROM deletions SEMI JOIN committed USING (user_or_group_prefix)) USING (item_key)
    ANTI JOIN winners USING (item_key)
    UNION ALL BY NAME FROM winners
),
new_items AS MATERIALIZED (
    SELECT item.* REPLACE (
        item.deleted
        OR (EXISTS (FROM committed) AND (parent.deleted OR grandparent.deleted) IS TRUE) AS deleted
    )
    FROM merged item
    LEFT JOIN merged parent ON parent.item_key = item.parent_item
    LEFT JOIN merged grandparent ON grandparent.item_key = parent.parent_item
),
new_libraries AS (
    FROM stored_libraries
    SEMI JOIN accessible USING (user_or_group_prefix)
    ANTI JOIN committed USING (user_or_group_prefix)
    UNION ALL
    SELECT user_or_group_prefix, library_name, head
    FROM committed JOIN accessible USING (user_or_group_prefix)
),
new_collections AS MATERIALIZED (
    FROM stored_collections
    SEMI JOIN accessible USING (user_or_group_prefix)
    ANTI JOIN committed USING (user_or_group_prefix)
    UNION ALL BY NAME
    FROM ({{replace_collections}}) SEMI JOIN committed USING (user_or_group_prefix)
),
new_history AS MATERIALIZED (
    FROM stored_history SEMI JOIN accessible USING (user_or_group_prefix)
    UNION ALL BY NAME
    FROM ({{pulled_history}}) SEMI JOIN committed USING (user_or_group_prefix)
),
outcomes AS (
    SELECT user_or_group_prefix,
           plan.pull_id,
           CASE WHEN action <> 'apply' THEN action
                WHEN committed.pull_id IS NULL THEN 'rolled_back'
                ELSE 'committed' END AS outcome
    FROM plan LEFT JOIN committed USING (user_or_group_prefix)
)
