SELECT
    date_day,
    count(*) FILTER (has_open) AS users_with_open_account,
    count(*) FILTER (has_open AND has_active) AS active_users,
    active_users / nullif(users_with_open_account, 0) AS active_rate
FROM (
    SELECT
        date_day,
        bool_or(is_account_open) AS has_open,
        bool_or(is_account_active_last_7_days) AS has_active
    FROM accounts_daily
    WHERE date_day IS NOT NULL AND user_id IS NOT NULL
    GROUP BY date_day, user_id
)
GROUP BY date_day
