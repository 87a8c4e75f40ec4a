WITH taken AS ({{listed_items}}),
{{sync_steps}},
offences (user_or_group_prefix, rule_name, bad_key) AS (
    SELECT user_or_group_prefix, 'key_too_long', item_key FROM own_rows WHERE length(item_key) > 8
    UNION
    SELECT user_or_group_prefix, 'type_too_long', item_key FROM own_rows WHERE length(item_type) > 20
    UNION (
        SELECT user_or_group_prefix, 'missing_parent', parent_item FROM own_rows
        WHERE parent_item IS NOT NULL
        EXCEPT
        SELECT user_or_group_prefix, 'missing_parent', item_key FROM own_rows
    )
)
SELECT user_or_group_prefix, pull_id, rule_name, count(*) AS bad_keys, min(bad_key) AS first_key
FROM offences JOIN applying USING (user_or_group_prefix)
GROUP BY ALL
