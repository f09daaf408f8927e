SELECT
    month_start,
    account_type,
    row_number() OVER (league ORDER BY transactions DESC, account_id) AS place,
    account_id,
    transactions,
    transactions / sum(transactions) OVER league AS share
FROM (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month_start,
        account_type,
        account_id,
        sum(total)::BIGINT AS transactions
    FROM account_day_totals JOIN account_register USING (account_id)
    GROUP BY ALL
)
WHERE transactions > 0
WINDOW league AS (PARTITION BY month_start, account_type)
QUALIFY place <= 10
