SELECT
    account_id,
    CASE
        WHEN count(account_type) = 0 THEN 'pending'
        WHEN max(closed_at) IS NULL OR max(reopened_at) > max(closed_at) THEN 'open'
        ELSE 'closed'
    END AS status,
    min(created_at) AS created_at,
    max(closed_at) AS last_closed_at,
    max(reopened_at) AS last_reopened_at,
    max(transaction_date) AS last_transaction_date,
    sum(number_of_transactions)::BIGINT AS total_transactions
FROM (
    SELECT * FROM stg_account_created
    UNION ALL BY NAME SELECT * FROM stg_account_closed
    UNION ALL BY NAME SELECT * FROM stg_account_reopened
    UNION ALL BY NAME SELECT * FROM stg_account_transactions
)
WHERE account_id IS NOT NULL
GROUP BY account_id
