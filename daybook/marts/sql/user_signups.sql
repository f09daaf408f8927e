-- When each holder in the register created their first account.
SELECT user_id, min(created_at) AS first_account_created_at FROM account_register GROUP BY ALL
