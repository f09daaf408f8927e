SELECT
    f.date_day,
    a.account_type,
    f.account_id,
    f.user_id,
    u.first_account_created_at AS user_first_account_created_at,
    f.* EXCLUDE (date_day, account_id, user_id)
FROM fct_accounts_snapshot_day f
JOIN account_register a ON a.account_id = f.account_id
LEFT JOIN user_signups u ON u.user_id = f.user_id
