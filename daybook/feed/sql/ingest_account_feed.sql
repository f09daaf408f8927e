WITH texts AS (
    SELECT
        message_id,
        max(text) FILTER (field_name = 'account_id_hashed') AS account_id,
        max(text) FILTER (field_name = 'user_id_hashed') AS user_id,
        max(text) FILTER (field_name = 'account_type') AS account_type,
        max(text) FILTER (field_name = time_field) AS raw_time,
        max(text) FILTER (field_name = 'transactions_num') AS raw_count
    FROM feed_fields
    GROUP BY ALL
), converted AS (
    SELECT
        *,
        source_name = 'account_created' AS is_creation,
        source_name = 'account_transactions' AS is_count,
        CASE WHEN raw_time NOT LIKE '0000%' AND regexp_full_match(
            raw_time,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z| UTC|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?'
        ) THEN
            try_cast(regexp_replace(raw_time, '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(try_cast(regexp_extract(raw_time, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
            + coalesce(try_cast(regexp_extract(raw_time, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
        END AS instant,
        CASE WHEN raw_time NOT LIKE '0000%' AND regexp_full_match(raw_time, '\d{4}-\d\d?-\d\d?')
            THEN try_cast(raw_time AS DATE)
        END AS day,
        CASE WHEN regexp_full_match(raw_count, '[+-]?\d+')
            THEN try_cast(raw_count AS BIGINT)
        END AS number
    FROM feed_objects LEFT JOIN texts USING (message_id)
), validated AS (
    SELECT
        *,
        if(is_count, day::TIMESTAMP, instant) AS event_at,
        CASE
            WHEN is_known_source IS NOT TRUE THEN 'unknown_source'
            WHEN body IS NULL THEN 'malformed'
            WHEN account_id IS NULL THEN 'null_account'
            WHEN event_at IS NULL THEN 'bad_time'
            WHEN is_count AND number IS NULL THEN 'bad_count'
            ELSE 'accepted'
        END AS status,
        status = 'accepted' AS accepted
    FROM converted
)
SELECT
    message_id,
    source_name,
    status,
    if(accepted, account_id, NULL) AS account_id,
    if(accepted, event_at, NULL) AS event_at,
    if(accepted AND is_creation, user_id, NULL) AS user_id,
    if(accepted AND is_creation, coalesce(account_type, 'unassigned'), NULL) AS account_type,
    if(accepted AND is_count, number, NULL) AS number_of_transactions
FROM validated
