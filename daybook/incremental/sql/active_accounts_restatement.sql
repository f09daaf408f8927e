WITH counted AS (
    SELECT * FROM loaded_transactions
    WHERE account_id IS NOT NULL
        AND number_of_transactions > 0
        AND transaction_date BETWEEN DATE '2010-01-01' AND DATE '2024-06-30'
)
SELECT
    date_day,
    count(DISTINCT account_id) FILTER (loaded_at::DATE <= date_day + 1) AS first_reported_accounts,
    count(DISTINCT account_id) AS final_accounts,
    final_accounts - first_reported_accounts AS late_accounts
FROM (
    SELECT unnest(generate_series(min(transaction_date), DATE '2024-06-30', INTERVAL 1 DAY))::DATE
    FROM counted
) calendar(date_day)
LEFT JOIN counted ON transaction_date BETWEEN date_day - 6 AND date_day
GROUP BY date_day
