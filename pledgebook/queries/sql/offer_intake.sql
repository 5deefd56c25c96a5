-- uses: floors
SELECT offer_id, contract_id, timezone('UTC', received_at)::DATE AS offer_date, offer_amount,
    floor_price, offer_amount - floor_price AS vs_floor,
    100 * vs_floor / nullif(floor_price, 0) AS vs_floor_pct,
    CASE WHEN floor_price IS NULL THEN 'no_floor' WHEN vs_floor < 0 THEN 'owner_decision'
        ELSE 'informational' END AS route
FROM app_requests LEFT JOIN floors USING (contract_id)
WHERE kind = 'offer' AND actor_role = 'assessor' AND contract_id IS NOT NULL AND offer_amount > 0
    AND offer_id IS NOT NULL AND offer_id NOT IN (SELECT offer_id FROM offers)
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY received_at, request_id) = 1
