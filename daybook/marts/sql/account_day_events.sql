-- Each account's days through the report day, with its events so far and the day's plain total.
WITH days AS (
    SELECT
        account_id,
        unnest(generate_series(
            greatest(created_at::DATE, DATE '2010-01-01'), DATE '2024-06-30', INTERVAL 1 DAY
        ))::DATE AS date_day
    FROM account_register
    WHERE created_at IS NOT NULL
), events AS (
    SELECT * FROM stg_account_closed UNION ALL BY NAME SELECT * FROM stg_account_reopened
)
SELECT
    d.account_id,
    d.date_day,
    t.total,
    max(e.closed_at) AS last_closed_at,
    max(e.reopened_at) AS last_reopened_at,
    greatest(count(e.closed_at), 1) * greatest(count(e.reopened_at), 1) AS inflation
FROM days d
LEFT JOIN account_day_totals t ON t.account_id = d.account_id AND t.transaction_date = d.date_day
LEFT JOIN events e
    ON e.account_id = d.account_id AND coalesce(e.closed_at, e.reopened_at)::DATE <= d.date_day
GROUP BY ALL
