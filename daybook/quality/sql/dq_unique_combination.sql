SELECT model, account_id, event_at, count(*) AS n_records
FROM staged_events
WHERE model <> 'stg_account_created'
GROUP BY ALL
HAVING count(*) > 1
