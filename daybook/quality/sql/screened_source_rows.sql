-- Every raw row with the reason for rejecting it, null if it is kept.
SELECT
    *,
    coalesce(fault, CASE WHEN row_number() OVER seniority > 1 THEN 'repeated_key' END) AS reason
FROM (
    SELECT
        *,
        CASE WHEN source_name <> 'account_created' THEN event_at END AS key_time,
        CASE
            WHEN account_id_hashed IS NULL THEN 'null_account'
            WHEN event_at IS NULL AND source_name <> 'account_created' THEN 'bad_time'
            WHEN account_type NOT IN ('unassigned', 'uk_retail', 'uk_retail_pot', 'uk_retail_joint')
                THEN 'bad_type'
        END AS fault
    FROM source_rows
)
WINDOW seniority AS (
    PARTITION BY source_name, account_id_hashed, key_time, fault
    ORDER BY loaded_at, user_id_hashed, account_type, raw_time, transactions_num
)
