SELECT
    date_day,
    user_id,
    count(*) AS total_accounts_opened,
    count(*) FILTER (is_account_open) AS total_open_accounts,
    count(*) FILTER (is_account_active_last_7_days) AS total_active_accounts_last_7_days,
    coalesce(sum(number_of_transactions), 0)::BIGINT AS number_of_transactions
FROM fct_accounts_snapshot_day_exact
WHERE user_id IS NOT NULL
GROUP BY ALL
