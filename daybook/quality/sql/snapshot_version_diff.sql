SELECT
    coalesce(o.date_day, e.date_day) AS date_day,
    count(*) FILTER (e.account_id IS NULL) AS only_original,
    count(*) FILTER (o.account_id IS NULL) AS only_exact,
    count(*) FILTER (o.account_id = e.account_id) AS in_both,
    count(*) FILTER (
        o.account_id = e.account_id
        AND o.number_of_transactions
        IS DISTINCT FROM e.number_of_transactions
    ) AS count_differs,
    count(*) FILTER (
        o.account_id = e.account_id
        AND o.number_of_account_transactions_to_date
        IS DISTINCT FROM e.number_of_account_transactions_to_date
    ) AS to_date_differs,
    count(*) FILTER (
        o.account_id = e.account_id
        AND o.number_of_account_transactions_last_7_days
        IS DISTINCT FROM e.number_of_account_transactions_last_7_days
    ) AS last_7_days_differs,
    count(*) FILTER (
        o.account_id = e.account_id
        AND o.is_account_active_last_7_days
        IS DISTINCT FROM e.is_account_active_last_7_days
    ) AS active_differs
FROM fct_accounts_snapshot_day o
FULL JOIN fct_accounts_snapshot_day_exact e
    ON o.account_id = e.account_id AND o.date_day = e.date_day
GROUP BY ALL
