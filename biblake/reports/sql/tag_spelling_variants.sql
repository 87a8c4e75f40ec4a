WITH spellings AS (
    SELECT user_or_group_prefix, tag,
           trim(regexp_replace(lower(tag), '[ _-]+', ' ', 'g'), ' ') AS folded,
           count(DISTINCT item_key) AS works
    FROM ({{tag_uses}})
    GROUP BY ALL
)
SELECT *, first(tag) OVER (same_fold ORDER BY works DESC, tag) AS preferred_tag
FROM spellings
WHERE folded <> ''
WINDOW same_fold AS (PARTITION BY user_or_group_prefix, folded)
QUALIFY count(*) OVER same_fold > 1
