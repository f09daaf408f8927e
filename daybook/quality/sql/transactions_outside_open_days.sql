WITH days AS (
    SELECT
        *,
        used_on < created_at::DATE AS too_early,
        (
            SELECT max(closed_at) FROM stg_account_closed c
            WHERE c.account_id = u.account_id AND closed_at::DATE < used_on
        ) AS closed_at
    FROM account_uses u JOIN account_register USING (account_id)
    WHERE created_at IS NOT NULL
)
SELECT
    account_id,
    used_on AS transaction_date,
    if(too_early, 'before_creation', 'while_closed') AS reason,
    transactions,
    if(too_early, NULL, closed_at) AS last_closed_at
FROM days d
WHERE too_early OR closed_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stg_account_reopened r
    WHERE r.account_id = d.account_id AND reopened_at > closed_at AND reopened_at::DATE <= used_on
)
