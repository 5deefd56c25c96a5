-- uses: open_contracts
SELECT contract_id, contract_num, principal AS loan_amount, status, loaded_at AS last_seen_at
FROM open_contracts
WHERE loaded_at < (SELECT max(loaded_at) FROM raw_contracts)
