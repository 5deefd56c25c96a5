-- uses: judged_assessments, latest_inspections, logged_days
SELECT contract_id, assessment_id, reason, loan_amount, max_loan,
    if(reason = 'over_max_loan', loan_amount - max_loan, NULL) AS excess,
    contract_id IN (
        SELECT contract_id FROM logged_days
        WHERE event_type = 'POLICY_DEVIATION' AND alert_date = '2025-06-20'
    ) AS already_logged
FROM judged_assessments SEMI JOIN latest_inspections USING (assessment_id)
WHERE reason IS NOT NULL
