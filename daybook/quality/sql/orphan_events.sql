WITH ids AS (
    SELECT
        source_name,
        account_id_hashed AS account_id,
        loaded_at,
        translate(
            trim(account_id_hashed, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS loose_id
    FROM source_rows
    WHERE account_id_hashed IS NOT NULL
), created AS (
    SELECT * FROM ids WHERE source_name = 'account_created'
)
SELECT
    source_name,
    account_id,
    count(*) AS row_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    bool_or(loose_id IN (SELECT loose_id FROM created)) AS has_near_match
FROM ids
WHERE account_id NOT IN (SELECT account_id FROM created)
GROUP BY source_name, account_id
