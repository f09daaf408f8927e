SELECT
    date_day,
    count(*) FILTER (total_open_accounts > 0) AS users_with_open_account,
    count(*) FILTER (total_open_accounts > 0 AND total_active_accounts_last_7_days > 0)
        AS active_users,
    active_users / nullif(users_with_open_account, 0) AS active_rate
FROM users_daily
GROUP BY date_day
