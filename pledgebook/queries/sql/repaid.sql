-- uses: operations
SELECT DISTINCT deposit_id AS contract_id
FROM operations
WHERE op_vid = 0 AND deposit_id IS NOT NULL
