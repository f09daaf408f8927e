-- Each account's creation date and the date of its first closure since, if any.
SELECT a.account_id, account_type, created_at::DATE AS created_on, min(closed_at)::DATE AS closed_on
FROM account_register a
LEFT JOIN stg_account_closed c ON c.account_id = a.account_id AND closed_at >= created_at
GROUP BY ALL
