WITH accounts AS (
    SELECT a.account_id, user_id, account_type, max(used_on) AS last_used_date
    FROM account_register a
    LEFT JOIN account_uses u ON u.account_id = a.account_id AND used_on <= DATE '2024-06-30'
    GROUP BY ALL
)
SELECT
    a.*,
    DATE '2024-06-30'
    - greatest(account_created_at::DATE, last_used_date, account_last_reopened_at::DATE)
        AS idle_days,
    EXISTS (
        SELECT 1 FROM accounts o
        WHERE o.user_id = a.user_id
            AND o.account_id <> a.account_id
            AND DATE '2024-06-30' - o.last_used_date < 90
    ) AS user_active_elsewhere
FROM accounts a JOIN fct_accounts_snapshot_day_exact USING (account_id)
WHERE date_day = DATE '2024-06-30' AND is_account_open AND idle_days >= 90
