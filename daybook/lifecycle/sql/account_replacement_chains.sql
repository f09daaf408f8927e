WITH RECURSIVE first_closures AS (
    SELECT account_id, min(closed_at) AS closed_at FROM stg_account_closed GROUP BY ALL
), links AS (
    SELECT DISTINCT ON (b.account_id) b.account_id, a.account_id AS replaced_account_id
    FROM account_register a
    JOIN first_closures USING (account_id)
    JOIN account_register b ON b.user_id = a.user_id AND b.account_type = a.account_type
    WHERE a.created_at < b.created_at
        AND closed_at BETWEEN b.created_at - INTERVAL 168 HOUR AND b.created_at
    ORDER BY b.account_id, closed_at DESC, a.account_id
), chains(account_id, replaced_account_id, root_account_id, depth, root_created_at) AS (
    SELECT account_id, NULL::VARCHAR, account_id, 0::BIGINT, created_at
    FROM account_register ANTI JOIN links USING (account_id)
    UNION ALL
    SELECT l.account_id, l.replaced_account_id, root_account_id, depth + 1, root_created_at
    FROM chains c JOIN links l ON l.replaced_account_id = c.account_id
)
SELECT * FROM chains
