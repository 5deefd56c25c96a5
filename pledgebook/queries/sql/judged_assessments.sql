-- uses: open_contracts, catalog_keys
SELECT DISTINCT contract_id, assessment_id, created_at, principal AS loan_amount, max_loan,
    CASE WHEN entry_no IS NULL THEN 'outside_catalog'
        WHEN principal > max_loan THEN 'over_max_loan' END AS reason
FROM assessments a
JOIN open_contracts USING (contract_id)
LEFT JOIN catalog_keys
    ON make_key = lower(trim(a.make, ' ')) AND model_key = lower(trim(a.model, ' '))
