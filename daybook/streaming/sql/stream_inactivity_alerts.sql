SELECT
    account_id,
    used_on AS last_used_date,
    used_on + 30 AS alert_date,
    lead(used_on) OVER (PARTITION BY account_id ORDER BY used_on) AS resumed_date
FROM account_uses
WHERE used_on <= DATE '2024-06-30'
QUALIFY alert_date < coalesce(resumed_date, DATE '2024-07-01')
