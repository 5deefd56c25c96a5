-- uses: contracts, terms, subjects, field_values, operations, states
WITH texts (table_name, row_id, column_name, text) AS (
    SELECT 'raw_contracts', contract_id, label, text FROM contracts
        UNPIVOT (text FOR label IN (contract_num, note, bcode, note_on_close_contract))
    UNION ALL SELECT 'raw_contracts_terms', id_term, label, text FROM terms
        UNPIVOT (text FOR label IN (acc_pay_scheme, tariff_name))
    UNION ALL SELECT 'raw_subjects', id, label, text FROM subjects
        UNPIVOT (text FOR label IN (name, note))
    UNION ALL SELECT 'raw_custom_fields_values', id, 'field_value', field_value FROM field_values
    UNION ALL SELECT 'raw_operations', op_id, 'op_info', op_info FROM operations
    UNION ALL SELECT 'raw_contract_states', state_id, 'code', code FROM states
)
SELECT table_name, column_name,
    CASE
        WHEN strlen(text) = length(text) THEN 'ascii'
        WHEN contains(text, chr(65533)) THEN 'lost_characters'
        WHEN regexp_matches(text, '([ÐÑРС][^[:ascii:]А-я]){2}|[À-ÿ]{4}') THEN 'wrong_code_page'
        WHEN regexp_matches(text, '[A-Za-z]\d*\p{Cyrillic}|\p{Cyrillic}\d*[A-Za-z]')
            THEN 'mixed_alphabets'
        ELSE 'readable'
    END AS finding,
    count(*) AS texts, min(row_id) AS first_row_id
FROM texts
WHERE replace(text, ' ', '') <> ''
GROUP BY ALL
