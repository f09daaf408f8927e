SELECT * EXCLUDE (
    number_of_account_transactions_to_date, number_of_account_transactions_last_7_days
)
FROM account_day_activity
