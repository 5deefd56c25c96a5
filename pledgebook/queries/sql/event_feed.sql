SELECT event_id, contract_id,
    row_number() OVER (PARTITION BY contract_id ORDER BY event_ts, event_id) AS seq,
    event_ts, event_type, actor,
    if(json_type(body, '$.offer_id') = 'VARCHAR', body ->> '$.offer_id', NULL) AS offer_id,
    if(json_type(body, '$.reason') = 'VARCHAR', body ->> '$.reason', NULL) AS reason,
    if(json_type(body, '$.note') = 'VARCHAR', body ->> '$.note', NULL) AS note,
    try_cast(regexp_extract(body ->> '$.amount', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(20, 2))
        AS amount,
    CASE WHEN json_type(body, '$.delivery.attempts') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.delivery.attempts' AS BIGINT) END AS attempts
FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS body FROM loan_events)
