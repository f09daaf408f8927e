SELECT
    date_day,
    account_type,
    count(*) FILTER (was_open) AS open_at_start,
    count(*) FILTER (was_open IS NULL) AS new_accounts,
    count(*) FILTER (NOT was_open AND is_account_open) AS reopened_accounts,
    count(*) FILTER (was_open IS NOT FALSE AND NOT is_account_open) AS closed_accounts,
    count(*) FILTER (is_account_open) AS open_at_end
FROM (
    SELECT *, lag(is_account_open) OVER (PARTITION BY account_id ORDER BY date_day) AS was_open
    FROM accounts_daily_exact
)
GROUP BY ALL
