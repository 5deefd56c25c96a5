-- uses: contracts
SELECT c.contract_id, p.contract_id AS prev_contract_id,
    c.contract_date AS new_date, p.contract_date AS prev_date,
    c.contract_date - p.contract_date AS gap_days,
    c.principal - p.principal AS principal_change,
    count(*) OVER (PARTITION BY p.contract_id) AS successors
FROM contracts c JOIN contracts p ON p.contract_id = c.id_prev_contract
