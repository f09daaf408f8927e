WITH instants AS (
    SELECT account_id, created_at AS instant FROM account_register
    UNION SELECT * FROM stg_account_closed
    UNION SELECT * FROM stg_account_reopened
), latest AS (
    SELECT
        account_id,
        instant,
        (
            SELECT max(closed_at) FROM stg_account_closed c
            WHERE c.account_id = i.account_id AND closed_at <= instant
        ) AS closed_at,
        (
            SELECT max(reopened_at) FROM stg_account_reopened r
            WHERE r.account_id = i.account_id AND reopened_at <= instant
        ) AS reopened_at
    FROM instants i JOIN account_register USING (account_id)
    WHERE instant >= created_at
), changes AS (
    SELECT *, closed_at IS NULL OR (reopened_at > closed_at) IS TRUE AS is_account_open
    FROM latest
    QUALIFY (
        is_account_open = lag(is_account_open) OVER (PARTITION BY account_id ORDER BY instant)
    ) IS NOT TRUE
)
SELECT
    account_id,
    row_number() OVER history AS period_number,
    instant AS valid_from,
    lead(instant) OVER history AS valid_to,
    is_account_open
FROM changes
WINDOW history AS (PARTITION BY account_id ORDER BY instant)
