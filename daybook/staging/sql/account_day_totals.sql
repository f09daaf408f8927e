-- The summed counts of each account id and date that has any.
SELECT account_id, transaction_date, sum(number_of_transactions)::BIGINT AS total
FROM stg_account_transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND number_of_transactions IS NOT NULL
GROUP BY ALL
