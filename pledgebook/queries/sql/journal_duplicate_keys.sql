SELECT idempotency_key, count(DISTINCT event_id) AS events,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM loan_events
GROUP BY idempotency_key
HAVING count(DISTINCT event_id) > 1
