WITH periods AS (
    SELECT user_id, account_id, valid_from, coalesce(valid_to, 'infinity') AS valid_to
    FROM account_status_history JOIN account_register USING (account_id)
    WHERE is_account_open AND user_id IS NOT NULL
), starts AS (
    SELECT
        p.*,
        count(*) FILTER (o.valid_to > p.valid_from) AS open_accounts,
        bool_and(o.valid_from = p.valid_from) AS starts_stretch
    FROM periods p
    JOIN periods o ON o.user_id = p.user_id AND p.valid_from BETWEEN o.valid_from AND o.valid_to
    GROUP BY ALL
), stretches AS (
    SELECT
        *,
        max(valid_from) FILTER (starts_stretch) OVER (PARTITION BY user_id ORDER BY valid_from)
            AS open_from
    FROM starts
)
SELECT
    user_id,
    open_from,
    nullif(max(valid_to), 'infinity') AS open_to,
    count(DISTINCT account_id) AS accounts,
    max(open_accounts) AS peak_open_accounts
FROM stretches
GROUP BY ALL
