WITH RECURSIVE holdings AS (
    SELECT DISTINCT user_id, account_id FROM stg_account_created WHERE user_id IS NOT NULL
), reachable(user_id, other_id) AS (
    SELECT user_id, user_id FROM holdings
    UNION
    SELECT r.user_id, theirs.user_id
    FROM reachable r
    JOIN holdings mine ON mine.user_id = r.other_id
    JOIN holdings theirs ON theirs.account_id = mine.account_id
)
SELECT
    r.user_id,
    min(other_id) AS group_id,
    count(DISTINCT other_id) AS group_users,
    count(DISTINCT account_id) AS group_accounts
FROM reachable r JOIN holdings h ON h.user_id = r.other_id
GROUP BY ALL
