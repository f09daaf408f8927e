SELECT
    used_on + delay::INT AS date_day,
    count(DISTINCT account_id) AS active_accounts,
    count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(range(7)) AS delay FROM account_uses)
JOIN account_register USING (account_id)
GROUP BY ALL
