-- uses: judged_assessments
-- Within one batch, the day's earliest deviating inspection gives the reason.
SELECT contract_id, timezone('UTC', created_at)::DATE AS event_date, loan_amount,
    first(reason ORDER BY created_at, assessment_id) AS reason,
    concat_ws('|', contract_id, 'POLICY_DEVIATION', event_date) AS idempotency_key
FROM judged_assessments
WHERE reason IS NOT NULL
GROUP BY contract_id, event_date, loan_amount
