SELECT DISTINCT * FROM stg_account_closed WHERE account_id IS NOT NULL AND closed_at IS NOT NULL
