-- uses: canonical_vehicles
WITH sales AS (
    SELECT contract_id, max(offer_amount) AS sale_price, any_value(principal) AS sold_principal
    FROM offers JOIN contracts USING (contract_id)
    WHERE decision = 'accepted' AND offer_amount IS NOT NULL
        AND contract_state = 2 AND principal > 0
    GROUP BY ALL
)
SELECT vehicle_make, vehicle_model, count(*) AS loans, sum(principal) AS volume,
    count(*) FILTER (contract_state IN (1, 2, 3)) AS finished,
    count(*) FILTER (contract_state IN (2, 3)) AS unredeemed,
    unredeemed / nullif(finished, 0) AS unredeemed_share,
    median(contract_close - plan_close_date - 32) FILTER (contract_state = 2)
        AS median_days_to_sell,
    count(sale_price) AS priced_sales,
    sum(sale_price) / sum(sold_principal) AS sale_to_principal
FROM contracts JOIN canonical_vehicles USING (contract_id) LEFT JOIN sales USING (contract_id)
GROUP BY vehicle_make, vehicle_model
