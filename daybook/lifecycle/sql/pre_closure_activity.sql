WITH weeks AS (
    SELECT *, closed_on - (7 * weeks_before)::INT AS first_day
    FROM (SELECT *, unnest(generate_series(1, 12)) AS weeks_before FROM first_closing_days)
), account_weeks AS (
    SELECT w.account_id, account_type, weeks_before, sum(transactions) AS transactions
    FROM weeks w
    LEFT JOIN account_uses u
        ON u.account_id = w.account_id AND used_on BETWEEN first_day AND first_day + 6
    WHERE first_day >= created_on
    GROUP BY ALL
)
SELECT
    account_type,
    weeks_before,
    count(*) AS accounts,
    count(transactions) AS transacting_accounts,
    avg(coalesce(transactions, 0)) AS mean_transactions
FROM account_weeks
GROUP BY ALL
