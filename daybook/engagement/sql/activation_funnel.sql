WITH ages AS (
    SELECT account_id, account_type, created_at, used_on - created_at::DATE AS age
    FROM account_register LEFT JOIN account_uses USING (account_id)
    WHERE created_at::DATE BETWEEN DATE '2010-01-01' AND DATE '2024-04-30'
), steps AS (
    SELECT
        account_id,
        account_type,
        date_trunc('month', created_at)::DATE AS creation_month,
        bool_or(age BETWEEN 0 AND 6) AS first_week,
        count(*) FILTER (age BETWEEN 0 AND 29) >= 3 AS three_days,
        bool_or(age BETWEEN 30 AND 59) AS second_month,
        min(age) FILTER (age BETWEEN 0 AND 59) AS first_use
    FROM ages
    GROUP BY ALL
)
SELECT
    creation_month,
    account_type,
    count(*) AS accounts,
    count(*) FILTER (first_week) AS activated,
    count(*) FILTER (first_week AND three_days) AS repeated,
    count(*) FILTER (first_week AND three_days AND second_month) AS retained,
    avg(first_use) AS mean_days_to_first_use
FROM steps
GROUP BY ALL
