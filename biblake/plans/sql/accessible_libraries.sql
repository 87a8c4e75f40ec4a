WITH accounts AS (SELECT *, TRY_CAST(payload AS JSON) AS body FROM api_accounts),
memberships AS (SELECT *, TRY_CAST(payload AS JSON) AS body FROM api_groups),
grants AS (
    SELECT account_id, fetched_at, '/users/' || (body ->> 'userID') AS prefix, 'My Library' AS name
    FROM accounts
    WHERE json_type(body, '$.userID') IN ('BIGINT', 'UBIGINT')
      AND (body -> '$.access.user.library') = 'true'
    UNION ALL
    SELECT account_id, fetched_at, '/groups/' || (body ->> 'id'), coalesce(body ->> '$.data.name', '')
    FROM memberships
    WHERE json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT prefix AS user_or_group_prefix,
       first(name ORDER BY fetched_at DESC, name) AS library_name,
       count(DISTINCT account_id) AS accounts
FROM grants
GROUP BY prefix
