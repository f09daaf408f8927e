WITH RECURSIVE months AS (
    SELECT
        account_type,
        month_start = DATE '2024-06-01' AS is_current,
        month_end_state AS state,
        lead(month_end_state) OVER (PARTITION BY account_id ORDER BY month_start) AS next_state
    FROM accounts_monthly JOIN account_register USING (account_id)
), states AS (
    SELECT account_type, unnest(['active', 'idle', 'closed']) AS origin
    FROM (SELECT DISTINCT account_type FROM months WHERE is_current)
), chances AS (
    SELECT
        s.account_type,
        origin,
        destination,
        coalesce(avg((next_state = destination)::INT), (origin = destination)::INT) AS chance
    FROM (SELECT *, unnest(['active', 'idle', 'closed']) AS destination FROM states) s
    LEFT JOIN months m ON m.account_type = s.account_type AND state = origin
    GROUP BY s.account_type, origin, destination
), outlook(account_type, months_ahead, account_state, expected_accounts) AS (
    SELECT account_type, 0::BIGINT, origin, count_if(is_current AND state = origin)::DOUBLE
    FROM states JOIN months USING (account_type)
    GROUP BY account_type, origin
    UNION ALL
    SELECT account_type, months_ahead + 1, destination, sum(expected_accounts * chance)
    FROM outlook JOIN chances USING (account_type)
    WHERE origin = account_state AND months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM outlook
