WITH sizes AS (SELECT user_or_group_prefix, count(*) AS library_works FROM ({{works}}) GROUP BY ALL)
SELECT user_or_group_prefix, tag_kind,
       row_number() OVER (
           PARTITION BY user_or_group_prefix, tag_kind ORDER BY count(*) DESC, tag
       )::INT AS tag_rank,
       tag,
       count(*) AS works,
       count(*) / library_works AS work_share
FROM ({{tag_uses}}) JOIN sizes USING (user_or_group_prefix)
GROUP BY user_or_group_prefix, tag_kind, tag, library_works
QUALIFY tag_rank <= 10
