-- uses: contracts
WITH RECURSIVE walk AS (
    SELECT contract_id, contract_state, id_prev_contract AS ahead, 1 AS chain_length FROM contracts
    UNION ALL
    SELECT w.contract_id, w.contract_state, p.id_prev_contract, chain_length + 1
    FROM walk w JOIN contracts p ON p.contract_id = ahead
    WHERE chain_length < 10
)
SELECT chain_length, count(*) AS contracts, count(*) FILTER (contract_state = 0) AS open_contracts,
    count(ahead) FILTER (chain_length = 10) AS saturated
FROM (FROM walk QUALIFY chain_length = max(chain_length) OVER (PARTITION BY contract_id))
GROUP BY chain_length
