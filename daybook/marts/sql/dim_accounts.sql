SELECT * REPLACE (
    total_account_transactions
    * (SELECT greatest(count(*), 1) FROM stg_account_closed WHERE account_id = a.account_id)
    * (SELECT greatest(count(*), 1) FROM stg_account_reopened WHERE account_id = a.account_id)
    AS total_account_transactions
)
FROM dim_accounts_exact a
