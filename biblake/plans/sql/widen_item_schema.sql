WITH listed AS (
    SELECT base_field,
           lower(regexp_replace(base_field, '([a-z])([A-Z])', '\1_\2', 'g')) AS column_name,
           row_number() OVER (ORDER BY min(list_order), base_field)::INT AS column_order
    FROM api_fields
    GROUP BY base_field
),
fields AS (
    SELECT *, column_name NOT IN (SELECT column_name FROM (DESCRIBE stored_items)) AS is_new
    FROM listed
),
newest AS (
    SELECT record_id FROM ({{readable_items}})
    QUALIFY row_number() OVER (
        PARTITION BY item_key ORDER BY pull_id DESC, item_version DESC, record_id DESC
    ) = 1
),
fetched AS MATERIALIZED (FROM ({{normalize_items}}) SEMI JOIN newest USING (record_id)),
merged AS (FROM stored_items ANTI JOIN fetched USING (item_key) UNION ALL BY NAME FROM fetched),
filled AS (
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM merged) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT column_name, count(DISTINCT record_id)
    FROM fetched
    JOIN ({{item_members}}) USING (record_id)
    LEFT JOIN api_fields alias
      ON alias.field_name = member AND coalesce(item_type, '') NOT IN ('attachment', 'note')
    JOIN fields ON fields.base_field = coalesce(alias.base_field, member)
    WHERE is_new AND text IS NOT NULL
    GROUP BY column_name
)
SELECT fields.*, coalesce(n, 0) AS filled_rows, (SELECT count(*) FROM merged) AS total_rows
FROM fields LEFT JOIN filled USING (column_name)
