SELECT
    account_id_hashed AS account_id,
    user_id_hashed AS user_id,
    coalesce(account_type, 'unassigned') AS account_type,
    event_at AS created_at
FROM source_rows
WHERE source_name = 'account_created'
