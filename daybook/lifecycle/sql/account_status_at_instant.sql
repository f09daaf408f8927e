WITH requests AS (
    SELECT
        request_id,
        account_id_hashed AS account_id,
        status_at,
        status_at >= created_at AS existed
    FROM status_requests LEFT JOIN account_register ON account_id = account_id_hashed
), answers AS (
    SELECT
        request_id,
        (
            SELECT max(closed_at) FROM stg_account_closed
            WHERE account_id = q.account_id AND closed_at <= status_at
        ) AS last_closed_at,
        (
            SELECT max(reopened_at) FROM stg_account_reopened
            WHERE account_id = q.account_id AND reopened_at <= status_at
        ) AS last_reopened_at,
        (
            SELECT coalesce(sum(total), 0)::BIGINT FROM account_day_totals
            WHERE account_id = q.account_id AND transaction_date < status_at::DATE
        ) AS transactions_before
    FROM requests q
    WHERE existed
)
SELECT
    requests.* EXCLUDE (existed),
    CASE
        WHEN existed IS NULL THEN 'unknown'
        WHEN NOT existed THEN 'not_created'
        WHEN last_closed_at IS NULL OR last_reopened_at > last_closed_at THEN 'open'
        ELSE 'closed'
    END AS status,
    answers.* EXCLUDE (request_id)
FROM requests LEFT JOIN answers USING (request_id)
