WITH event_models(model, time_column) AS (
    VALUES
        ('stg_account_closed', 'closed_at'),
        ('stg_account_reopened', 'reopened_at'),
        ('stg_account_transactions', 'transaction_date')
), results(model, test_name, column_names, failures) AS (
    SELECT model, 'unique', tested, (SELECT count(*) FROM dq_unique WHERE model = m.model)
    FROM (
        VALUES
            ('stg_account_created', 'account_id'),
            ('stg_account_transactions', 'account_transaction_id')
    ) m(model, tested)
    UNION ALL
    SELECT model, 'not_null', tested,
        (SELECT count(*) FROM dq_not_null WHERE model = m.model AND column_name = tested)
    FROM (
        SELECT model, unnest(['account_id', time_column]) FROM event_models
        UNION ALL SELECT 'stg_account_created', 'account_id'
        UNION ALL SELECT 'stg_account_transactions', 'account_transaction_id'
    ) m(model, tested)
    UNION ALL
    SELECT 'stg_account_created', 'accepted_values', 'account_type', count(*)
    FROM dq_accepted_values
    UNION ALL
    SELECT model, 'unique_combination', 'account_id,' || time_column,
        (SELECT count(*) FROM dq_unique_combination WHERE model = m.model)
    FROM event_models m
    UNION ALL
    SELECT 'dim_accounts', 'unique', 'account_id', count(account_id)
    FROM (SELECT account_id FROM dim_accounts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_accounts', 'not_null', 'account_id', count(*) - count(account_id) FROM dim_accounts
    UNION ALL
    SELECT 'dim_users', 'unique', 'user_id', count(user_id)
    FROM (SELECT user_id FROM dim_users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_users', 'not_null', 'user_id', count(*) - count(user_id) FROM dim_users
    UNION ALL
    SELECT 'fct_accounts_snapshot_day', 'unique_combination', 'date_day,account_id', count(*)
    FROM (SELECT 1 FROM fct_accounts_snapshot_day GROUP BY date_day, account_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'accounts_daily', 'unique_combination', 'date_day,account_id', count(*)
    FROM (SELECT 1 FROM accounts_daily GROUP BY date_day, account_id HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
