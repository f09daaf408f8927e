SELECT
    *,
    account_last_closed_at IS NULL
    OR (account_last_reopened_at > account_last_closed_at) IS TRUE AS is_account_open
FROM (
    SELECT
        account_id,
        user_id,
        account_type,
        created_at AS account_created_at,
        (SELECT max(closed_at) FROM stg_account_closed WHERE account_id = a.account_id)
            AS account_last_closed_at,
        (SELECT max(reopened_at) FROM stg_account_reopened WHERE account_id = a.account_id)
            AS account_last_reopened_at,
        (SELECT max(transaction_date) FROM stg_account_transactions WHERE account_id = a.account_id)
            AS account_last_transaction_date,
        (
            SELECT sum(number_of_transactions)::BIGINT
            FROM stg_account_transactions
            WHERE account_id = a.account_id
        ) AS total_account_transactions
    FROM account_register a
)
