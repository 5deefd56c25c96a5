-- uses: open_contracts, alert_schedule, logged_days
SELECT contract_id, event_type, offset_days, message_kind, recipients,
    concat_ws('|', contract_id, event_type, '2025-06-20') AS idempotency_key
FROM open_contracts
JOIN alert_schedule USING (offset_days)
ANTI JOIN (FROM logged_days WHERE alert_date = '2025-06-20') USING (contract_id, event_type)
