SELECT
    account_id,
    transaction_date,
    total AS transactions,
    baseline / 28 AS baseline_mean,
    sqrt(28 * squares - baseline * baseline) / 28 AS baseline_stddev
FROM (
    SELECT
        d.*,
        min(b.transaction_date) AS first_date,
        sum(if(b.transaction_date >= d.transaction_date - 28, b.total, 0)) AS baseline,
        sum(if(b.transaction_date >= d.transaction_date - 28, b.total::HUGEINT * b.total, 0))
            AS squares
    FROM account_day_totals d
    JOIN account_day_totals b
        ON b.account_id = d.account_id AND b.transaction_date < d.transaction_date
    WHERE d.total >= 10
    GROUP BY ALL
)
WHERE first_date <= transaction_date - 28
    AND 28 * total > baseline
    AND (28 * total - baseline) * (28 * total - baseline)
        > 16 * (28 * squares - baseline * baseline)
