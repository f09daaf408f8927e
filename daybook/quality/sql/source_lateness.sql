WITH lags AS (
    SELECT source_name, loaded_at, loaded_at::DATE AS load_date, load_date - event_at::DATE AS lag
    FROM source_rows
), days AS (
    SELECT
        source_name,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM lags
    GROUP BY source_name
)
SELECT
    source_name,
    load_date,
    count(loaded_at) AS row_count,
    count(loaded_at) - count(lag) AS undated_rows,
    count(*) FILTER (lag >= 2) AS late_rows,
    list(lag ORDER BY lag)[(count(lag) * 95 + 99) // 100] AS p95_lag_days,
    max(lag) AS max_lag_days
FROM days LEFT JOIN lags USING (source_name, load_date)
GROUP BY source_name, load_date
