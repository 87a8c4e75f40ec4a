WITH credits AS MATERIALIZED ({{credits}})
SELECT a.creator AS first_creator,
       b.creator AS second_creator,
       count(*) AS works,
       count(DISTINCT a.user_or_group_prefix) AS libraries,
       sum(1 / (a.team_size - 1)) AS strength
FROM credits a JOIN credits b USING (item_key)
WHERE a.creator < b.creator
GROUP BY ALL
