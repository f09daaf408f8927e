WITH events AS (
    SELECT * FROM stg_account_created
    UNION ALL BY NAME SELECT * FROM stg_account_closed
    UNION ALL BY NAME SELECT * FROM stg_account_reopened
    UNION ALL BY NAME SELECT * FROM stg_account_transactions
    UNION ALL BY NAME
    SELECT
        *,
        if(source_name = 'account_created', event_at, NULL) AS created_at,
        if(source_name = 'account_closed', event_at, NULL) AS closed_at,
        if(source_name = 'account_reopened', event_at, NULL) AS reopened_at,
        if(source_name = 'account_transactions', event_at::DATE, NULL) AS transaction_date
    FROM ingest_account_feed
    WHERE status = 'accepted'
), accounts AS (
    SELECT DISTINCT ON (account_id) account_id, user_id, account_type, created_at
    FROM events
    WHERE account_type IS NOT NULL
    ORDER BY account_id, created_at NULLS LAST, user_id NULLS LAST, account_type
)
SELECT
    a.* RENAME (created_at AS account_created_at),
    max(closed_at) AS account_last_closed_at,
    max(reopened_at) AS account_last_reopened_at,
    max(transaction_date) AS account_last_transaction_date,
    sum(number_of_transactions)::BIGINT AS total_account_transactions,
    max(closed_at) IS NULL OR (max(reopened_at) > max(closed_at)) IS TRUE AS is_account_open
FROM accounts a JOIN events USING (account_id)
GROUP BY ALL
