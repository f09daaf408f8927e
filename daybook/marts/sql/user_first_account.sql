SELECT user_id, min(created_at) AS first_account_created_at FROM stg_account_created GROUP BY ALL
