SELECT
    user_id,
    row_number() OVER versions AS version_number,
    date_day AS valid_from,
    lead(date_day) OVER versions AS valid_to,
    total_accounts_opened,
    total_open_accounts,
    total_active_accounts_last_7_days
FROM (
    SELECT
        *,
        [total_accounts_opened, total_open_accounts, total_active_accounts_last_7_days] AS counts
    FROM users_daily
    QUALIFY counts IS DISTINCT FROM (lag(counts) OVER (PARTITION BY user_id ORDER BY date_day))
)
WINDOW versions AS (PARTITION BY user_id ORDER BY date_day)
