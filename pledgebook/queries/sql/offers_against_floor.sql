-- uses: floors, standing_offers
SELECT offer_id, contract_id, offer_date, offer_amount, floor_price,
    offer_amount - floor_price AS vs_floor,
    100 * vs_floor / nullif(floor_price, 0) AS vs_floor_pct,
    CASE WHEN floor_price IS NULL THEN 'no_floor' WHEN vs_floor < 0 THEN 'owner_decision'
        WHEN vs_floor >= 0 THEN 'informational' END AS route,
    decision
FROM standing_offers LEFT JOIN floors USING (contract_id)
