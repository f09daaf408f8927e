SELECT model, 'account_id' AS column_name, account_id, event_at
FROM staged_events
WHERE account_id IS NULL
UNION ALL
SELECT model, time_column, account_id, event_at
FROM staged_events
WHERE event_at IS NULL AND model <> 'stg_account_created'
