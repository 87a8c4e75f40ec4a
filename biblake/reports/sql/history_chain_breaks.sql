WITH ranges AS (
    SELECT *,
           coalesce(max(version_to) OVER (
               PARTITION BY user_or_group_prefix
               ORDER BY version_from, version_to
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS reached
    FROM (SELECT DISTINCT user_or_group_prefix, version_from, version_to FROM stored_history)
),
checks (user_or_group_prefix, problem, expected_version, found_version, version_to) AS (
    SELECT user_or_group_prefix, IF(version_from > reached, 'gap', 'overlap'),
           reached, version_from, version_to
    FROM ranges
    UNION ALL
    SELECT user_or_group_prefix, 'cursor',
           coalesce(max(version_to), 0), coalesce(max(cursor_version), 0), NULL
    FROM ranges FULL JOIN stored_libraries USING (user_or_group_prefix)
    GROUP BY user_or_group_prefix
)
SELECT * FROM checks WHERE expected_version <> found_version
