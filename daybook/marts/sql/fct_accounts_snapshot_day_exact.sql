SELECT
    date_day,
    a.account_id,
    user_id,
    created_at AS account_created_at,
    last_closed_at AS account_last_closed_at,
    last_reopened_at AS account_last_reopened_at,
    total AS number_of_transactions,
    (sum(total) OVER life)::BIGINT AS number_of_account_transactions_to_date,
    (sum(total) OVER recent)::BIGINT AS number_of_account_transactions_last_7_days,
    last_closed_at IS NULL OR (last_reopened_at > last_closed_at) IS TRUE AS is_account_open,
    (sum(total) OVER recent > 0) IS TRUE AS is_account_active_last_7_days
FROM account_register a
JOIN account_day_events e ON e.account_id = a.account_id
WINDOW
    life AS (PARTITION BY a.account_id ORDER BY date_day),
    recent AS (PARTITION BY a.account_id ORDER BY date_day ROWS 6 PRECEDING)
