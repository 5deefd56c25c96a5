-- uses: contracts, terms, subjects, field_values, operations, states
WITH links (table_name, column_name, parent_table, id) AS (
    SELECT 'raw_contracts', 'id_prev_contract', 'raw_contracts', id_prev_contract FROM contracts
    UNION ALL SELECT 'raw_contracts_terms', 'contract_id', 'raw_contracts', contract_id FROM terms
    UNION ALL SELECT 'raw_subjects', 'id_contract', 'raw_contracts', id_contract FROM subjects
    UNION ALL SELECT 'raw_operations', 'deposit_id', 'raw_contracts', deposit_id FROM operations
    UNION ALL SELECT 'raw_custom_fields_values', 'id_obj', 'raw_subjects', id_obj FROM field_values
    UNION ALL
    SELECT 'raw_contracts', 'contract_state', 'raw_contract_states', contract_state FROM contracts
),
parents (parent_table, id) AS (
    SELECT 'raw_contracts', contract_id FROM contracts
    UNION ALL SELECT 'raw_subjects', id FROM subjects
    UNION ALL SELECT 'raw_contract_states', state_id FROM states
),
declared (table_name, column_name, parent_table) AS (
    VALUES
        ('raw_contracts', 'id_prev_contract', 'raw_contracts'),
        ('raw_contracts_terms', 'contract_id', 'raw_contracts'),
        ('raw_subjects', 'id_contract', 'raw_contracts'),
        ('raw_operations', 'deposit_id', 'raw_contracts'),
        ('raw_custom_fields_values', 'id_obj', 'raw_subjects'),
        ('raw_contracts', 'contract_state', 'raw_contract_states')
)
SELECT d.table_name, d.column_name, d.parent_table, count(l.table_name) AS row_count,
    count(l.table_name) - count(l.id) AS null_rows,
    count(l.id) - count(p.id) AS broken_rows,
    count(DISTINCT l.id) - count(DISTINCT p.id) AS missing_ids
FROM declared d
LEFT JOIN links l ON l.table_name = d.table_name AND l.column_name = d.column_name
LEFT JOIN parents p ON p.parent_table = l.parent_table AND p.id = l.id
GROUP BY ALL
