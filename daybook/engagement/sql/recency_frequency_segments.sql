SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER () AS volume_score
FROM (
    SELECT
        user_id,
        DATE '2024-06-30' - max(used_on) AS recency_days,
        count(*) AS active_days,
        sum(transactions)::BIGINT AS transactions
    FROM user_active_days
    GROUP BY user_id
)
