-- uses: contracts, states
SELECT coalesce(state_id, contract_state) AS state_id, code, sort_order,
    count(contract_id) AS contracts, sum(principal) AS principal
FROM states FULL JOIN contracts ON contract_state = state_id
GROUP BY 1, code, sort_order
