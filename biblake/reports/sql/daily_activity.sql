WITH days AS (
    SELECT user_or_group_prefix,
           synced::DATE AS sync_day,
           count(DISTINCT (synced, version_from, version_to)) AS syncs,
           list_unique(flatten(list(modified)))::BIGINT AS modified_keys,
           list_unique(flatten(list(coalesce(deleted.items, []))))::BIGINT AS deleted_keys
    FROM stored_history
    WHERE synced IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(modified_keys + deleted_keys)::BIGINT
        FROM days earlier
        WHERE earlier.user_or_group_prefix = days.user_or_group_prefix
          AND days.sync_day - earlier.sync_day BETWEEN 0 AND 27) AS changes_28_days
FROM days
