-- The raw rows of all four sources, each with its time or date read as event_at.
SELECT
    *,
    CASE WHEN raw_time NOT LIKE '0000%' AND regexp_full_match(
        raw_time,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z| UTC|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?'
    ) THEN
        try_cast(regexp_replace(raw_time, '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(raw_time, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
        + coalesce(try_cast(regexp_extract(raw_time, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
    END AS event_at
FROM (
    SELECT 'account_created' AS source_name, created_ts AS raw_time, * FROM account_created
    UNION ALL BY NAME
    SELECT 'account_closed' AS source_name, closed_ts AS raw_time, * FROM account_closed
    UNION ALL BY NAME
    SELECT 'account_reopened' AS source_name, reopened_ts AS raw_time, * FROM account_reopened
)
UNION ALL BY NAME
SELECT
    'account_transactions' AS source_name,
    date AS raw_time,
    *,
    CASE WHEN date NOT LIKE '0000%' AND regexp_full_match(date, '\d{4}-\d\d?-\d\d?')
        THEN try_cast(date AS DATE)
    END::TIMESTAMP AS event_at
FROM account_transactions
