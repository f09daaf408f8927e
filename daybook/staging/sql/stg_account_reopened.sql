SELECT account_id_hashed AS account_id, event_at AS reopened_at
FROM source_rows
WHERE source_name = 'account_reopened'
