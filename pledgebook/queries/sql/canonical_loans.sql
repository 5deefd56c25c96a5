-- uses: open_contracts, states, renewal_detect
SELECT contract_id, contract_date AS issue_date, plan_close_date AS due_date, offset_days,
    code AS status_raw, renewed, renewed_date, status,
    NULL::VARCHAR AS client_name, NULL::VARCHAR AS vehicle_id, NULL::VARCHAR AS vehicle_make,
    NULL::VARCHAR AS vehicle_model, NULL::BIGINT AS vehicle_year
FROM open_contracts
JOIN renewal_detect USING (contract_id)
LEFT JOIN states ON state_id = contract_state
