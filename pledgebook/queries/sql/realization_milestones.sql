-- uses: daily_pricing_snapshot, standing_offers
SELECT contract_id, days_since_default,
    CASE days_since_default WHEN 7 THEN 'check_price' WHEN 14 THEN 'cut_price'
        ELSE 'review_offers' END AS advice,
    realization_price, floor_price,
    CASE WHEN days_since_default = 14 AND realization_price IS NOT NULL
        THEN greatest(round(realization_price * 0.95, 2), floor_price) END AS advised_price,
    count(offer_id) AS offer_count, count(offer_id) - count(decision) AS waiting_offers,
    max(offer_amount) AS best_offer, max(offer_date) AS last_offer_date
FROM daily_pricing_snapshot LEFT JOIN standing_offers USING (contract_id)
WHERE days_since_default IN (7, 14, 30)
GROUP BY ALL
