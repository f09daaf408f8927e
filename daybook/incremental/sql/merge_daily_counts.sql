SELECT
    account_id,
    transaction_date,
    sum(number_of_transactions)::BIGINT AS number_of_transactions,
    count(*) AS source_rows,
    max(loaded_at) AS last_loaded_at
FROM loaded_transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
