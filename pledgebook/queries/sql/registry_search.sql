-- uses: loan_registry
SELECT search_name, contract_id,
    row_number() OVER (PARTITION BY search_name ORDER BY offset_days DESC NULLS LAST, contract_id)
        AS list_position,
    contract_num, vin, status, loan_amount
FROM (
    SELECT 'late_make' AS search_name, * FROM loan_registry
    WHERE status IN ('overdue', 'premarketing') AND vehicle_make = 'avrelo'
    UNION ALL
    SELECT 'large_renewed', * FROM loan_registry
    WHERE renewed AND loan_amount BETWEEN 5000 AND 20000
    UNION ALL
    SELECT 'digits', * FROM loan_registry WHERE contract_num LIKE '%17%' OR vin LIKE '%17%'
    UNION ALL
    SELECT 'vin_text', * FROM loan_registry WHERE contract_num ILIKE '%qq-a%' OR vin LIKE '%QQA%'
)
