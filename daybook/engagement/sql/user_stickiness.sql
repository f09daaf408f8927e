SELECT
    date_day,
    count(DISTINCT user_id) FILTER (used_on = date_day) AS users_1d,
    count(DISTINCT user_id) FILTER (used_on > date_day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM (
    SELECT unnest(generate_series(min(used_on), DATE '2024-06-30', INTERVAL 1 DAY))::DATE
    FROM user_active_days
) calendar(date_day)
LEFT JOIN user_active_days ON used_on BETWEEN date_day - 27 AND date_day
GROUP BY date_day
