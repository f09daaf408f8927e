WITH events AS (
    SELECT account_id, 'closed' AS event_type, closed_at AS event_at FROM stg_account_closed
    UNION
    SELECT account_id, 'reopened', reopened_at FROM stg_account_reopened
)
SELECT
    account_id,
    event_type,
    event_at,
    CASE
        WHEN event_at < created_at THEN 'before_creation'
        WHEN count(*) OVER (PARTITION BY account_id, event_at) = 2 THEN 'same_instant'
        WHEN event_type = lag(event_type, 1, 'reopened') OVER history
            THEN if(event_type = 'closed', 'closed_twice', 'reopened_while_open')
    END AS fault,
    lag(event_at) OVER history AS previous_event_at
FROM events JOIN account_register USING (account_id)
WHERE event_at IS NOT NULL
WINDOW history AS (PARTITION BY account_id ORDER BY event_at, event_type DESC)
QUALIFY fault IS NOT NULL
