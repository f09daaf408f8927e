WITH members AS (
    SELECT
        user_id,
        date_trunc('month', first_account_created_at)::DATE AS signup_month,
        unnest(generate_series(0, date_diff('month', signup_month, DATE '2024-06-01')))
            AS months_since
    FROM user_signups
    WHERE user_id IS NOT NULL
        AND first_account_created_at::DATE BETWEEN DATE '2010-01-01' AND DATE '2024-06-30'
)
SELECT
    signup_month,
    months_since,
    count(DISTINCT m.user_id) AS cohort_users,
    count(DISTINCT a.user_id) AS active_users,
    active_users / cohort_users AS retention
FROM members m
LEFT JOIN user_active_days a
    ON a.user_id = m.user_id
    AND date_trunc('month', used_on) = signup_month + to_months(months_since)
GROUP BY signup_month, months_since
