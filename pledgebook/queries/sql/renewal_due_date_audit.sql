-- uses: open_contracts, renewal_detect
SELECT contract_id, plan_close_date AS due_date, payment_date,
    plan_close_date - payment_date AS days_granted, status,
    days_granted IS NULL OR days_granted <= 0 AS is_suspect
FROM open_contracts JOIN renewal_detect USING (contract_id)
WHERE payment_date IS NOT NULL
