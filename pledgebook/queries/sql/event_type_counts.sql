SELECT event_type, count(DISTINCT event_id) AS event_count,
    count(DISTINCT contract_id) AS contracts, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM loan_events
GROUP BY ALL
