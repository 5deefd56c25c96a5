-- uses: offer_intake
SELECT contract_id, floor_price, count(*) OVER loan AS offer_count,
    count(*) FILTER (route = 'owner_decision') OVER loan AS below_floor,
    offer_id AS best_offer_id, offer_amount AS best_amount, route AS best_route
FROM offer_intake
WINDOW loan AS (PARTITION BY contract_id)
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY offer_amount DESC, offer_id) = 1
