SELECT DISTINCT date_day FROM fct_accounts_snapshot_day WHERE date_day IS NOT NULL
