SELECT idempotency_key, event_id, event_ts, timezone('UTC', event_ts)::DATE AS event_date,
    contract_id, event_type, count(*) OVER (PARTITION BY idempotency_key) - 1 AS dropped_rows
FROM loan_events
QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY event_ts, event_id) = 1
