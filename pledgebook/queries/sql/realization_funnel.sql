-- uses: contracts, standing_offers
SELECT contract_id, count(*) AS offer_count,
    first(offer_id ORDER BY offer_date, offer_id) AS first_offer_id,
    first(offer_amount ORDER BY offer_date, offer_id) AS first_offer_amount,
    min(offer_date) - (plan_close_date + 16) AS days_to_first_offer,
    max(offer_amount) FILTER (decision = 'accepted') AS sale_price,
    if(sale_price > 0, first_offer_amount / sale_price, NULL) AS first_to_final
FROM contracts JOIN standing_offers USING (contract_id)
WHERE offer_date IS NOT NULL AND offer_amount IS NOT NULL
GROUP BY contract_id, plan_close_date
