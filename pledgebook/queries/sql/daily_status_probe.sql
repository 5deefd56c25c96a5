-- uses: load_loans_staging, status_ranges
SELECT contract_id::BIGINT AS contract_id,
    (SELECT count(*) FROM load_loans_staging) AS row_count,
    due_date,
    DATE '2025-06-20' - due_date AS offset_days,
    status,
    CASE WHEN offset_days IN (39, 46, 62) THEN 'owner' ELSE roles END AS notify_roles,
    format('Daily check: contract {} is {}, due on {}.', contract_id, status, due_date) AS message
FROM load_loans_staging
JOIN status_ranges ON DATE '2025-06-20' - due_date BETWEEN first_offset AND last_offset
ORDER BY 1, due_date
LIMIT 1
