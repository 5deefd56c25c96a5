SELECT DISTINCT contract_id, assessment_id, created_at, base_price,
    timezone('UTC', created_at)::DATE AS assessed_on
FROM assessments
WHERE base_price IS NOT NULL AND assessed_on <= '2025-06-20'
