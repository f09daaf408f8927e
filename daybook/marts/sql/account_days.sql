SELECT date_day, account_id, account_created_at AS created_at FROM fct_accounts_snapshot_day
