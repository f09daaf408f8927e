SELECT DISTINCT ON (account_id) *, count(*) OVER (PARTITION BY account_id) AS creation_rows
FROM stg_account_created
WHERE account_id IS NOT NULL
ORDER BY account_id, created_at NULLS LAST, user_id NULLS LAST, account_type
