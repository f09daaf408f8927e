-- The staged transactions with their arrival time. Existing keys use this text for a null part.
SELECT
    md5(
        coalesce(date, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(account_id_hashed, '_dbt_utils_surrogate_key_null_')
    ) AS account_transaction_id,
    account_id_hashed AS account_id,
    CASE WHEN regexp_full_match(transactions_num, '[+-]?\d+')
        THEN try_cast(transactions_num AS BIGINT)
    END AS number_of_transactions,
    CASE WHEN date NOT LIKE '0000%' AND regexp_full_match(date, '\d{4}-\d\d?-\d\d?')
        THEN try_cast(date AS DATE)
    END AS transaction_date,
    loaded_at
FROM account_transactions
