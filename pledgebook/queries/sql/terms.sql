SELECT * FROM raw_contracts_terms
QUALIFY row_number() OVER (PARTITION BY id_term ORDER BY loaded_at DESC) = 1
