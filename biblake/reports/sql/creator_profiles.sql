SELECT creator,
       count(*) AS works,
       count(DISTINCT user_or_group_prefix) AS libraries,
       count(*) FILTER (creators[1] = creator) AS first_named,
       min(year) AS first_year,
       max(year) AS last_year,
       first(publication_title ORDER BY venue_works DESC, publication_title) AS main_venue
FROM (
    SELECT *, count(publication_title) OVER (PARTITION BY creator, publication_title) AS venue_works
    FROM ({{credits}})
)
GROUP BY creator
