SELECT item_type, column_name,
       count(*) AS works,
       count(nullif(value, '')) AS filled,
       filled / count(*) AS filled_share,
       count(DISTINCT nullif(value, '')) AS distinct_values,
       max(length(nullif(value, '')))::INT AS longest
FROM ({{field_values}})
GROUP BY item_type, column_name
