SELECT DISTINCT contract_id, event_type, timezone('UTC', event_ts)::DATE AS alert_date
FROM loan_events
