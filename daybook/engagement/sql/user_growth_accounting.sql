WITH user_weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', used_on)::DATE AS week FROM user_active_days
), standings AS (
    SELECT
        week_start,
        bool_or(week = week_start) AS now,
        bool_or(week = week_start - 7) AS last_week,
        bool_or(week < week_start) AS earlier
    FROM (
        SELECT unnest(generate_series(min(week), DATE '2024-06-24', INTERVAL 7 DAY))::DATE
        FROM user_weeks
    ) calendar(week_start)
    JOIN user_weeks ON week <= week_start
    GROUP BY week_start, user_id
)
SELECT
    week_start,
    count(*) FILTER (now) AS active_users,
    count(*) FILTER (now AND NOT earlier) AS new_users,
    count(*) FILTER (now AND last_week) AS retained_users,
    count(*) FILTER (now AND earlier AND NOT last_week) AS returned_users,
    count(*) FILTER (last_week AND NOT now) AS lapsed_users
FROM standings
GROUP BY ALL
