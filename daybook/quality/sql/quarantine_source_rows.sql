SELECT source_name, account_id_hashed, raw_time, loaded_at, reason
FROM screened_source_rows
WHERE reason IS NOT NULL
