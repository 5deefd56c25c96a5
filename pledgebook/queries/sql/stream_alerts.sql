-- uses: alert_schedule, logged_days
SELECT DISTINCT contract_id, event_type, alert_date,
    concat_ws('|', contract_id, event_type, alert_date) AS idempotency_key
FROM (SELECT *, timezone('UTC', loaded_at)::DATE AS alert_date FROM raw_contracts)
JOIN alert_schedule ON offset_days = alert_date - plan_close_date
ANTI JOIN logged_days USING (contract_id, event_type, alert_date)
WHERE contract_state = 0
