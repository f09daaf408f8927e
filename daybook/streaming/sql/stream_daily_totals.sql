SELECT
    transaction_date,
    account_type,
    count(*) AS source_rows,
    count(*) - count(number_of_transactions) AS missing_counts,
    coalesce(sum(number_of_transactions), 0)::BIGINT AS transactions
FROM stg_account_transactions LEFT JOIN account_register USING (account_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
