-- uses: contracts
WITH RECURSIVE descent AS (
    SELECT contract_id, if(id_prev_contract IS NULL, 'root', 'broken') AS chain_end,
        contract_id AS root_id, contract_date AS root_date, 1 AS chain_position
    FROM contracts c
    WHERE NOT EXISTS (FROM contracts p WHERE p.contract_id = c.id_prev_contract)
    UNION ALL
    SELECT c.contract_id, chain_end, root_id, root_date, chain_position + 1
    FROM descent d JOIN contracts c ON c.id_prev_contract = d.contract_id
)
SELECT contract_id, coalesce(chain_end, 'cycle') AS chain_end, root_id, root_date, chain_position
FROM contracts LEFT JOIN descent USING (contract_id)
