-- uses: contracts, alert_schedule, logged_days
WITH days AS (
    SELECT contract_id, plan_close_date, DATE '2025-06-07' + unnest(range(14))::INT AS alert_date
    FROM contracts
    WHERE contract_state = 0
)
SELECT contract_id, alert_date, event_type, offset_days,
    concat_ws('|', contract_id, event_type, alert_date) AS idempotency_key
FROM days
JOIN alert_schedule ON offset_days = alert_date - plan_close_date
ANTI JOIN logged_days USING (contract_id, event_type, alert_date)
