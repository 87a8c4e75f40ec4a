SELECT facet, facet_value,
       count(*) AS view_rows,
       count(DISTINCT title) AS titles,
       count(DISTINCT user_or_group_prefix) AS libraries
FROM (FROM ({{publish_item_rows}}) WHERE tag = 'to read')
UNPIVOT (facet_value FOR facet IN (automatic_tag, collection, publication_title))
GROUP BY ALL
