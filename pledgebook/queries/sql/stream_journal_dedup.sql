-- Within one batch, the earliest event of a key is the one that is stored.
SELECT idempotency_key, event_id, event_ts, contract_id, event_type, payload
FROM loan_events
QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY event_ts, event_id) = 1
