SELECT DISTINCT ON (account_id) * FROM fct_accounts_snapshot_day ORDER BY account_id, date_day DESC
