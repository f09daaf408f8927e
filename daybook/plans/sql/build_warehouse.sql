SELECT model, layer, materialization, 'analytics' AS schema_name, row_count
FROM (
    SELECT 'stg_account_created', 'staging', 'view', count(*) FROM stg_account_created
    UNION ALL
    SELECT 'stg_account_closed', 'staging', 'view', count(*) FROM stg_account_closed
    UNION ALL
    SELECT 'stg_account_reopened', 'staging', 'view', count(*) FROM stg_account_reopened
    UNION ALL
    SELECT 'stg_account_transactions', 'staging', 'view', count(*) FROM stg_account_transactions
    UNION ALL
    SELECT 'fct_accounts_snapshot_day', 'marts', 'table', count(*) FROM fct_accounts_snapshot_day
    UNION ALL
    SELECT 'dim_accounts', 'marts', 'table', count(*) FROM dim_accounts
    UNION ALL
    SELECT 'dim_users', 'marts', 'table', count(*) FROM dim_users
    UNION ALL
    SELECT 'accounts_daily', 'activation', 'table', count(*) FROM accounts_daily
) models(model, layer, materialization, row_count)
