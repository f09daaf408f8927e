-- The account and time of every staged row, by model.
SELECT
    'stg_account_created' AS model, 'created_at' AS time_column, account_id, created_at AS event_at
FROM stg_account_created
UNION ALL
SELECT 'stg_account_closed', 'closed_at', account_id, closed_at FROM stg_account_closed
UNION ALL
SELECT 'stg_account_reopened', 'reopened_at', account_id, reopened_at FROM stg_account_reopened
UNION ALL
SELECT 'stg_account_transactions', 'transaction_date', account_id, transaction_date::TIMESTAMP
FROM stg_account_transactions
