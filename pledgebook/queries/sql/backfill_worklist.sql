-- uses: open_contracts
SELECT contract_id, offset_days, offset_days >= 32 AS in_realization, principal AS loan_amount,
    count(DISTINCT assessment_id) AS unpriced_assessments
FROM open_contracts LEFT JOIN assessments USING (contract_id)
WHERE offset_days >= 11
GROUP BY contract_id, offset_days, principal
HAVING count(base_price) = 0
