WITH RECURSIVE credits AS MATERIALIZED ({{credits}}),
links AS MATERIALIZED (
    SELECT DISTINCT a.creator, b.creator AS other FROM credits a JOIN credits b USING (item_key)
),
reached AS (
    SELECT creator, creator AS origin FROM links GROUP BY creator HAVING creator = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (creator) WHERE origin < other
),
labels AS (SELECT creator, min(origin) AS group_name FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_name, count(DISTINCT creator) AS group_creators, count(DISTINCT item_key) AS group_works
    FROM labels JOIN credits USING (creator)
    GROUP BY ALL
)
SELECT creator, group_name, group_creators, group_works FROM labels JOIN sizes USING (group_name)
