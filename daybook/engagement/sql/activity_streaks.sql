WITH days AS (
    SELECT
        account_id,
        used_on,
        (used_on - lag(used_on) OVER (PARTITION BY account_id ORDER BY used_on) = 1) IS NOT TRUE
            AS starts_run
    FROM account_uses
    WHERE used_on <= DATE '2024-06-30'
), runs AS (
    SELECT d.account_id, s.used_on AS first_day, max(d.used_on) AS last_day, count(*) AS days
    FROM days d
    ASOF JOIN (SELECT * FROM days WHERE starts_run) s
        ON s.account_id = d.account_id AND d.used_on >= s.used_on
    GROUP BY ALL
)
SELECT
    account_id,
    count(*) AS streaks,
    sum(days)::BIGINT AS transacting_days,
    max(days) AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    max(if(last_day = DATE '2024-06-30', days, 0)) AS current_days
FROM runs
GROUP BY ALL
