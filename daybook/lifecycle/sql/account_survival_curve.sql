WITH lives AS (
    SELECT
        account_type,
        (closed_on <= DATE '2024-06-30') IS TRUE AS ended,
        if(ended, closed_on, DATE '2024-06-30') - created_on AS duration
    FROM first_closing_days
    WHERE created_on BETWEEN DATE '2010-01-01' AND DATE '2024-06-30'
), ages AS (
    SELECT
        account_type,
        age_days,
        count(*) AS at_risk,
        count(*) FILTER (ended AND duration = age_days) AS closed_accounts
    FROM (SELECT DISTINCT account_type, duration AS age_days FROM lives WHERE ended)
    JOIN lives USING (account_type)
    WHERE duration >= age_days
    GROUP BY ALL
)
SELECT
    *,
    product(1 - closed_accounts / at_risk) OVER (PARTITION BY account_type ORDER BY age_days)
        AS survival
FROM ages
