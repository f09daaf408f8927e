WITH users AS (
    SELECT
        date_day,
        ['type_and_month', 'type', 'month', 'all'][grouping(account_type, signup_month) + 1]
            AS breakdown,
        account_type,
        signup_month,
        bool_or(is_account_open) AS has_open,
        bool_or(is_account_active_last_7_days) AS has_active
    FROM (
        SELECT *, date_trunc('month', user_first_account_created_at)::DATE AS signup_month
        FROM accounts_daily
    )
    WHERE date_day IS NOT NULL AND user_id IS NOT NULL
    GROUP BY date_day, user_id, CUBE (account_type, signup_month)
)
SELECT
    date_day,
    breakdown,
    account_type,
    signup_month,
    count(*) FILTER (has_open) AS users_with_open_account,
    count(*) FILTER (has_open AND has_active) AS active_users,
    active_users / nullif(users_with_open_account, 0) AS active_rate
FROM users
GROUP BY date_day, breakdown, account_type, signup_month
