SELECT * EXCLUDE (date_day, number_of_transactions)
FROM user_signups
LEFT JOIN (SELECT * FROM users_daily WHERE date_day = DATE '2024-06-30') USING (user_id)
