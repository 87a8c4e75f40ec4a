WITH stored_libraries AS (FROM stored_libraries LIMIT 0),
stored_items AS (FROM stored_items LIMIT 0),
stored_collections AS (FROM stored_collections LIMIT 0),
taken AS ({{listed_items}}),
{{sync_steps}},
listed_fields AS (
    SELECT DISTINCT base_field,
           lower(regexp_replace(base_field, '([a-z])([A-Z])', '\1_\2', 'g')) AS column_name
    FROM api_fields
),
standard_cells AS MATERIALIZED (
    SELECT item_key, unnest(json_keys(item)) AS column_name, unnest(item ->> '$.*') AS value
    FROM (SELECT item_key, to_json(new_items) AS item FROM new_items)
),
sources AS (
    SELECT item_key, item_type, record_id
    FROM upserts SEMI JOIN committed USING (user_or_group_prefix)
    QUALIFY pull_id = max(pull_id) OVER (PARTITION BY item_key)
),
cells AS (
    FROM standard_cells
    UNION ALL
    SELECT sources.item_key, column_name, arg_max(text, coalesce(alias.alias_rank, 0))
    FROM sources
    JOIN ({{item_members}}) USING (record_id)
    LEFT JOIN api_fields alias
      ON alias.field_name = member AND coalesce(item_type, '') NOT IN ('attachment', 'note')
    JOIN listed_fields ON listed_fields.base_field = coalesce(alias.base_field, member)
    WHERE text IS NOT NULL AND column_name NOT IN (SELECT column_name FROM standard_cells)
    GROUP BY ALL
),
table_rows AS (
    WITH stored_libraries AS (FROM new_libraries),
    stored_items AS (FROM new_items),
    stored_collections AS (FROM new_collections),
    tagged AS MATERIALIZED ({{tagged_rows}})
    SELECT 'items' AS table_name, item_key, 1 AS copies FROM stored_items
    UNION ALL SELECT 'item_rows', item_key, sum(greatest(len(automatic_tag), 1)) FROM tagged GROUP BY ALL
    UNION ALL SELECT 'bundled_rows', item_key, count(*) FROM tagged GROUP BY ALL
),
shown AS (
    SELECT table_name, base_field, column_name, copies,
           IF(table_name <> 'items' AND column_name = 'extra' AND contains(value, ':'), '', value) AS text
    FROM (SELECT *, unnest(['items', 'item_rows', 'bundled_rows']) AS table_name FROM listed_fields)
    LEFT JOIN table_rows USING (table_name)
    LEFT JOIN cells USING (item_key, column_name)
)
SELECT table_name, base_field, column_name,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (text IS NOT NULL), 0)::BIGINT AS filled_rows,
       count(DISTINCT text) AS distinct_values,
       coalesce(sum(copies * length(text)), 0)::BIGINT AS total_length
FROM shown
GROUP BY ALL
