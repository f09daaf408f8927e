SELECT account_id_hashed AS account_id, event_at AS closed_at
FROM source_rows
WHERE source_name = 'account_closed'
GROUP BY account_id_hashed, raw_time, event_at
