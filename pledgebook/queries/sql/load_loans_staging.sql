-- uses: newest_export
SELECT row_id::VARCHAR AS contract_id, NULL::VARCHAR AS vehicle_id, NULL::VARCHAR AS client_name,
    NULL::VARCHAR AS vehicle_make, NULL::VARCHAR AS vehicle_model, NULL::BIGINT AS vehicle_year,
    (loaded ->> 'DEPOSIT_SUM')::DECIMAL(20, 0) * 0.01 AS loan_amount,
    (loaded ->> 'CONTRACT_DATE')::DATE AS issue_date,
    (loaded ->> 'PLAN_CLOSE_DATE')::DATE AS due_date,
    NULL::VARCHAR AS status_raw, NULL::BOOLEAN AS renewed, NULL::DATE AS renewed_date,
    TIMESTAMPTZ '2025-06-20 02:00:00+00' AS loaded_at
FROM newest_export
WHERE source_table = 'CONTRACTS' AND row_id IS NOT NULL
