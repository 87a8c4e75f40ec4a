WITH holdings AS (
    SELECT user_or_group_prefix AS library, clean_doi,
           count(*) OVER (PARTITION BY user_or_group_prefix) AS dois
    FROM ({{identified_works}})
    WHERE clean_doi IS NOT NULL
    GROUP BY user_or_group_prefix, clean_doi
)
SELECT a.library AS first_library,
       b.library AS second_library,
       count(*) AS shared_dois,
       a.dois AS first_dois,
       b.dois AS second_dois,
       count(*) / (a.dois + b.dois - count(*)) AS jaccard
FROM holdings a JOIN holdings b USING (clean_doi)
WHERE a.library < b.library
GROUP BY a.library, b.library, a.dois, b.dois
HAVING count(*) >= 2
