SELECT * EXCLUDE (user_id, is_account_open, is_account_active_last_7_days)
FROM fct_accounts_snapshot_day
