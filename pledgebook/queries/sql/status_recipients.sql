-- uses: open_contracts
SELECT contract_id,
    unnest(if(offset_days IN (39, 46, 62), ['owner'], string_split(roles, ','))) AS recipient,
    offset_days, status
FROM open_contracts
WHERE status <> 'active'
