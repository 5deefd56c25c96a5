SELECT 'raw_contracts' AS table_name, contract_id AS row_id, loaded_at, source_blob
FROM raw_contracts
UNION ALL SELECT 'raw_contracts_terms', id_term, loaded_at, source_blob FROM raw_contracts_terms
UNION ALL SELECT 'raw_subjects', id, loaded_at, source_blob FROM raw_subjects
UNION ALL SELECT 'raw_operations', op_id, loaded_at, source_blob FROM raw_operations
UNION ALL SELECT 'raw_contract_states', state_id, loaded_at, source_blob FROM raw_contract_states
UNION ALL
SELECT 'raw_custom_fields_values', id, loaded_at, source_blob FROM raw_custom_fields_values
