SELECT
    user_id,
    count(*) AS total_accounts_opened,
    count(*) FILTER (is_account_open) AS total_open_accounts,
    count(*) FILTER (is_account_active_last_7_days) AS total_active_accounts_last_7_days
FROM latest_account_record
WHERE user_id IS NOT NULL
GROUP BY ALL
