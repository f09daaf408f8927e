SELECT
    date_trunc('month', valid_from)::DATE AS closure_month,
    account_type,
    count(*) AS closures,
    count(valid_to) AS reopened,
    count(*) FILTER (valid_to <= valid_from + INTERVAL 168 HOUR) AS within_7_days,
    count(*) FILTER (valid_to <= valid_from + INTERVAL 720 HOUR) AS within_30_days,
    median((epoch_us(valid_to) - epoch_us(valid_from)) / 3.6e9) AS median_hours_closed
FROM account_status_history JOIN account_register USING (account_id)
WHERE NOT is_account_open
GROUP BY ALL
