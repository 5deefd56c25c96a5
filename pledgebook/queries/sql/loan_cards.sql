-- uses: daily_pricing_snapshot, latest_inspections, standing_offers
WITH histories AS (
    SELECT contract_id, list(event_id ORDER BY event_ts, event_id) AS event_ids
    FROM (SELECT DISTINCT contract_id, event_id, event_ts FROM loan_events)
    GROUP BY ALL
),
bids AS (
    SELECT contract_id, list(offer_id ORDER BY offer_date NULLS LAST, offer_id) AS offer_ids,
        count(*) - count(decision) AS waiting
    FROM standing_offers
    GROUP BY ALL
)
SELECT contract_id, c.principal AS loan_amount, vehicle_id,
    if(offset_days >= 16, status, NULL) AS checklist,
    realization_price, floor_price, assessment_id, max_loan,
    coalesce(event_ids, []) AS event_ids,
    coalesce(offer_ids, []) AS offer_ids,
    coalesce(waiting, 0) AS waiting_offers
FROM contracts c
JOIN canonical_vehicles USING (contract_id)
LEFT JOIN open_contracts USING (contract_id)
LEFT JOIN daily_pricing_snapshot USING (contract_id)
LEFT JOIN latest_inspections USING (contract_id)
LEFT JOIN histories USING (contract_id)
LEFT JOIN bids USING (contract_id)
