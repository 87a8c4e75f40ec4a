WITH RECURSIVE pairs AS MATERIALIZED ({{coauthor_pairs}}),
links (creator, other) AS (
    SELECT first_creator, second_creator FROM pairs
    UNION ALL
    SELECT second_creator, first_creator FROM pairs
),
ranks AS (
    SELECT 0 AS iteration, creator, count(*) AS neighbours, count(*) OVER () AS n, 1 / n AS score
    FROM links
    GROUP BY creator
    UNION ALL
    SELECT iteration + 1, other, count(*), n, 0.15 / n + 0.85 * sum(score / neighbours)
    FROM ranks JOIN links USING (creator)
    WHERE iteration < 10
    GROUP BY iteration, other, n
)
SELECT creator, neighbours, score FROM ranks WHERE iteration = 10
