-- Each message once, with its payload as body if that is one JSON object.
SELECT
    *,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body,
    source_name IN ('account_created', 'account_closed', 'account_reopened', 'account_transactions')
        AS is_known_source,
    if(source_name = 'account_transactions', 'date', replace(source_name, 'account_', '') || '_ts')
        AS time_field
FROM (SELECT DISTINCT * FROM account_feed)
