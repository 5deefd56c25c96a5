-- uses: canonical_loans, canonical_vehicles
SELECT contract_id, contract_num, v.vehicle_make, v.vehicle_model, vin, principal AS loan_amount,
    issue_date, due_date, DATE '2025-06-20' - coalesce(renewed_date, issue_date) AS cycle_day,
    offset_days, status, renewed,
    CASE
        WHEN status IS NULL THEN 'fix_due_date'
        WHEN status = 'active' THEN 'none'
        WHEN status = 'attention' THEN 'call_client'
        WHEN status = 'overdue' THEN 'chase_overdue'
        WHEN status = 'premarketing' THEN 'premarketing_checklist'
        WHEN offset_days = 39 THEN 'check_price'
        WHEN offset_days = 46 THEN 'cut_price'
        WHEN offset_days = 62 THEN 'review_offers'
        ELSE 'realization_protocol'
    END AS next_action
FROM canonical_loans
JOIN contracts USING (contract_id)
JOIN canonical_vehicles v USING (contract_id)
