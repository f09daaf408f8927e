"""Table and column comments shown by ``DESCRIBE`` for published models."""

MODEL_DOCS = {
    "stg_account_created": "Creation rows as delivered, with fixed names and types.",
    "stg_account_closed": "Closures, without rows that were delivered more than once.",
    "stg_account_reopened": "Reopens as delivered, repeats included.",
    "stg_account_transactions": "Daily transaction counts as delivered. A day's rows add up.",
    "fct_accounts_snapshot_day": "State and activity of every account on every day of its life.",
    "dim_accounts": "Every account with its latest events, total transactions and state.",
    "dim_users": "Every user with their signup time and numbers of accounts.",
    "accounts_daily": "The daily fact with account type and signup time, for self-serve reports.",
}

COLUMN_DOCS = {
    "account_id": "Identifies the account.",
    "user_id": "Identifies the account's holder.",
    "account_type": "The product, or 'unassigned' if none was recorded.",
    "created_at": "The instant of creation, null if unreadable.",
    "closed_at": "The instant of closing, null if unreadable.",
    "reopened_at": "The instant of reopening, null if unreadable.",
    "account_transaction_id": "A hash of the raw date and account id.",
    "transaction_date": "The day that the count is for, null if unreadable.",
    "date_day": "The UTC day. Under classic rules, null for an account that has no day yet.",
    "account_created_at": "When the account was first created.",
    "account_last_closed_at": "The latest closure so far, if any.",
    "account_last_reopened_at": "The latest reopen so far, if any.",
    "account_last_transaction_date": "The latest day with a transaction row, if any.",
    "number_of_transactions": (
        "The day's count. Classic daily tables multiply it by the closures and reopens so far."
    ),
    "number_of_account_transactions_to_date": "The daily counts summed through this day.",
    "number_of_account_transactions_last_7_days": (
        "The daily counts summed over the rolling span: 8 days under classic rules, 7 under exact."
    ),
    "total_account_transactions": (
        "All counts summed. Classic rules multiply this by the account's closures and reopens."
    ),
    "is_account_open": "Never closed so far, or reopened strictly after the latest closure.",
    "is_account_active_last_7_days": (
        "The rolling sum exists (classic rules) or is above 0 (exact rules)."
    ),
    "first_account_created_at": "When the user created their first account.",
    "user_first_account_created_at": "When the account's holder created their first account.",
    "total_accounts_opened": "The user's accounts, open or not.",
    "total_open_accounts": "The user's accounts that are open on the fact's last day.",
    "total_active_accounts_last_7_days": "The user's accounts active on the fact's last day.",
}
