SELECT account_type, count(*) AS n_records
FROM stg_account_created
WHERE account_type NOT IN ('unassigned', 'uk_retail', 'uk_retail_pot', 'uk_retail_joint')
GROUP BY ALL
