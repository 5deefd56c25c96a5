SELECT *, CAST(deposit_sum AS DECIMAL(20, 0)) * 0.01 AS principal
FROM raw_contracts
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1
