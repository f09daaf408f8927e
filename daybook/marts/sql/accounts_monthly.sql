SELECT
    * EXCLUDE (ends_open),
    number_of_transactions
    - lag(number_of_transactions) OVER (PARTITION BY account_id ORDER BY month_start)
        AS change_from_previous_month,
    CASE WHEN NOT ends_open THEN 'closed' WHEN transacting_days > 0 THEN 'active' ELSE 'idle' END
        AS month_end_state
FROM (
    SELECT
        account_id,
        date_trunc('month', date_day)::DATE AS month_start,
        count(*) AS days_covered,
        count(*) FILTER (is_account_open) AS open_days,
        count(*) FILTER (number_of_transactions > 0) AS transacting_days,
        coalesce(sum(number_of_transactions), 0)::BIGINT AS number_of_transactions,
        arg_max(is_account_open, date_day) AS ends_open
    FROM fct_accounts_snapshot_day_exact
    GROUP BY ALL
)
