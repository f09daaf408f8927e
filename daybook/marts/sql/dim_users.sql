SELECT * FROM user_signups LEFT JOIN user_account_counts USING (user_id)
