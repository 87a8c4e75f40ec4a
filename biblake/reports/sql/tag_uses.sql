-- Each work once per kind of tag and distinct non-empty tag.
SELECT DISTINCT * FROM (
    SELECT item_key, user_or_group_prefix, 'manual' AS tag_kind, unnest(tags) AS tag FROM ({{works}})
    UNION ALL
    SELECT item_key, user_or_group_prefix, 'automatic', unnest(automatic_tags) FROM ({{works}})
)
WHERE tag <> ''
