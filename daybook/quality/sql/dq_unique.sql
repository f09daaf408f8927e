SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_account_created' AS model, 'account_id' AS column_name, account_id AS failing_value
    FROM stg_account_created
    UNION ALL
    SELECT 'stg_account_transactions', 'account_transaction_id', account_transaction_id
    FROM stg_account_transactions
)
WHERE failing_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
