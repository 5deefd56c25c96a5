-- uses: open_contracts, repaid, subjects, field_values
SELECT 'contracts_total' AS metric, count(*) AS amount FROM contracts
UNION ALL SELECT 'open_total', count(*) FROM open_contracts
UNION ALL SELECT 'open_reopened', count(id_prev_contract) FROM open_contracts
UNION ALL SELECT 'open_repaid', count(*) FROM open_contracts JOIN repaid USING (contract_id)
UNION ALL SELECT 'open_renewed', count(*) FROM open_contracts
    WHERE id_prev_contract IS NOT NULL OR contract_id IN (FROM repaid)
UNION ALL SELECT 'contracts_in_chains', count(*) FROM contracts
    WHERE id_prev_contract IS NOT NULL OR contract_id IN (SELECT id_prev_contract FROM contracts)
UNION ALL SELECT 'renewal_operations', count(*) FROM operations WHERE op_vid = 0
UNION ALL SELECT 'renewal_contracts', count(*) FROM repaid
UNION ALL SELECT 'increase_operations', count(*) FROM operations WHERE op_vid = 4
UNION ALL SELECT 'subjects_total', count(*) FROM subjects
UNION ALL SELECT 'subjects_without_vin', count(*) FROM subjects s
    WHERE NOT EXISTS (FROM field_values WHERE id_obj = s.id AND id_field IN (12, 22) AND is_filled)
