SELECT contract_id, created_at, assessment_id, assessor, vehicle_year, total_discount,
    base_price, max_loan
FROM assessments
QUALIFY row_number() OVER (
    PARTITION BY contract_id ORDER BY created_at DESC, assessment_id DESC
) = 1
