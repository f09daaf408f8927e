WITH in_source AS (
    SELECT
        t.account_id,
        sum(t.number_of_transactions) AS everything,
        sum(t.number_of_transactions) FILTER (f.date_day IS NULL) AS outside
    FROM stg_account_transactions t
    LEFT JOIN fct_accounts_snapshot_day f
        ON f.account_id = t.account_id AND f.date_day = t.transaction_date
    GROUP BY ALL
)
SELECT
    account_id,
    coalesce(everything, 0)::BIGINT AS source_total,
    coalesce(outside, 0)::BIGINT AS outside_total,
    coalesce(total_account_transactions, 0) AS dimension_total,
    coalesce(number_of_account_transactions_to_date, 0) AS snapshot_total,
    dimension_total - source_total AS dimension_excess,
    snapshot_total + outside_total - source_total AS snapshot_excess,
    d.is_account_open <> l.is_account_open AS open_state_differs
FROM dim_accounts d
JOIN latest_account_record l USING (account_id)
LEFT JOIN in_source USING (account_id)
