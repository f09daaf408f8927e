SELECT
    source_name,
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS messages,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    field_name IN ('account_id_hashed', time_field)
    OR source_name = 'account_created' AND field_name IN ('user_id_hashed', 'account_type')
    OR source_name = 'account_transactions' AND field_name = 'transactions_num' AS is_known_field
FROM feed_fields
GROUP BY ALL
