-- uses: open_contracts, priced_assessments
SELECT contract_id, plan_close_date + 16 AS threshold_date,
    CASE WHEN assessed_on <= threshold_date THEN 'in_force'
        WHEN assessed_on > threshold_date THEN 'backfill' ELSE 'none' END AS basis,
    assessment_id, assessed_on, base_price
FROM open_contracts LEFT JOIN priced_assessments USING (contract_id)
WHERE plan_close_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contract_id
    ORDER BY if(basis = 'in_force', (created_at, assessment_id), NULL) DESC NULLS LAST,
        created_at, assessment_id
) = 1
