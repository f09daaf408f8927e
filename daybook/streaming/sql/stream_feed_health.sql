SELECT
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (status <> 'accepted') AS rejected,
    rejected * 20 > messages AS is_alert
FROM account_feed JOIN ingest_account_feed USING (message_id)
GROUP BY hour_start
