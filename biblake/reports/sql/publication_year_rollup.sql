SELECT CASE WHEN item_type IS NULL THEN 'all'
            WHEN pub_decade IS NULL THEN 'type'
            WHEN pub_year IS NULL THEN 'decade'
            ELSE 'year' END AS rollup_level,
       item_type, pub_decade, pub_year,
       count(*) AS works,
       count(DISTINCT user_or_group_prefix) AS libraries,
       count(DISTINCT publication_title) AS venues
FROM (SELECT *, coalesce(year, 0) AS pub_year, pub_year // 10 * 10 AS pub_decade FROM ({{dated_works}}))
GROUP BY ROLLUP (item_type, pub_decade, pub_year)
HAVING count(*) > 0
