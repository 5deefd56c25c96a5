-- uses: open_contracts
SELECT contract_id, c.contract_state, c.plan_close_date AS due_date, c.principal AS loan_amount,
    c.loaded_at, status
FROM contracts c LEFT JOIN open_contracts USING (contract_id)
