-- uses: alert_schedule, floors, standing_offers, policy_deviations, schema_guard_source
WITH subjects (message_kind, subject, recipients, contract_id) AS (
    SELECT message_kind, contract_id::VARCHAR, recipients, contract_id
    FROM open_contracts JOIN alert_schedule USING (offset_days)
    UNION SELECT if(offer_amount < floor_price, 8, 9), offer_id, 'owner', contract_id
    FROM standing_offers LEFT JOIN floors USING (contract_id)
    UNION SELECT 10, assessment_id, 'owner', contract_id
    FROM assessments a JOIN catalog_keys
        ON make_key = lower(trim(a.make, ' ')) AND model_key = lower(trim(a.model, ' '))
    WHERE liquidity_class IN ('green', 'yellow')
    UNION SELECT 11, '2025-06-20', 'owner', NULL
    UNION SELECT 12, contract_id::VARCHAR, 'owner', contract_id FROM policy_deviations
    UNION SELECT 13, source_blob, 'assessor,manager,owner', NULL
    FROM schema_guard_source WHERE difference <> 'none'
)
SELECT message_kind, subject, unnest(string_split(recipients, ',')) AS recipient, contract_id,
    '/loan?id=' || contract_id AS card_link,
    if(message_kind = 8, ['accept', 'reject'], []) AS buttons
FROM subjects
