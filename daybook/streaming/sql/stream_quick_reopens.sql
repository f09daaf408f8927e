SELECT DISTINCT *, (epoch_us(reopened_at) - epoch_us(closed_at)) // 1000000 AS seconds_closed
FROM stg_account_closed JOIN stg_account_reopened USING (account_id)
WHERE reopened_at > closed_at AND reopened_at <= closed_at + INTERVAL 24 HOUR
