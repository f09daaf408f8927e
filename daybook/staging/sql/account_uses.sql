-- The summed counts above 0 of each account id and date that has any.
SELECT account_id, transaction_date AS used_on, sum(number_of_transactions)::BIGINT AS transactions
FROM stg_account_transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND number_of_transactions > 0
GROUP BY ALL
