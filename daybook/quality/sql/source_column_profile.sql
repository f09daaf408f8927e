WITH cells AS (
    SELECT source_name, 'account_id_hashed' AS column_name, account_id_hashed AS raw, false AS lost
    FROM source_rows
    UNION ALL
    SELECT 'account_created', 'user_id_hashed', user_id_hashed, false FROM account_created
    UNION ALL
    SELECT 'account_created', 'account_type', account_type, false FROM account_created
    UNION ALL
    SELECT
        source_name,
        if(source_name = 'account_transactions', 'date', source_name[9:] || '_ts'),
        raw_time,
        event_at IS NULL
    FROM source_rows
    UNION ALL
    SELECT
        'account_transactions',
        'transactions_num',
        transactions_num,
        NOT regexp_full_match(transactions_num, '[+-]?\d+')
        OR try_cast(transactions_num AS BIGINT) IS NULL
    FROM account_transactions
)
SELECT
    source_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(raw) AS null_count,
    count(raw) FILTER (lost) AS unreadable_count,
    count(DISTINCT raw) AS distinct_count,
    max(length(raw)) AS max_length
FROM cells
GROUP BY ALL
