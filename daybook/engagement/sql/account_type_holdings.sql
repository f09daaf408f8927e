SELECT
    has_retail,
    has_pot,
    has_joint,
    has_other,
    count(*) AS users,
    sum(accounts)::BIGINT AS open_accounts,
    count(*) FILTER (is_active) AS active_users,
    count(*) / sum(count(*)) OVER () AS user_share
FROM (
    SELECT
        bool_or(account_type = 'uk_retail') AS has_retail,
        bool_or(account_type = 'uk_retail_pot') AS has_pot,
        bool_or(account_type = 'uk_retail_joint') AS has_joint,
        bool_or(account_type NOT IN ('uk_retail', 'uk_retail_pot', 'uk_retail_joint')) AS has_other,
        count(*) AS accounts,
        bool_or(is_account_active_last_7_days) AS is_active
    FROM accounts_daily_exact
    WHERE date_day = DATE '2024-06-30' AND is_account_open AND user_id IS NOT NULL
    GROUP BY user_id
)
GROUP BY has_retail, has_pot, has_joint, has_other
