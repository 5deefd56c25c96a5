SELECT contract_id, timezone('UTC', min(loaded_at))::DATE AS event_date,
    concat_ws('|', contract_id, 'IMPORT', event_date) AS idempotency_key
FROM raw_contracts
WHERE contract_id NOT IN (SELECT contract_id FROM loan_events WHERE event_type = 'IMPORT')
GROUP BY contract_id
