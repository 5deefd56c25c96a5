-- uses: realization_funnel, canonical_vehicles
SELECT vehicle_make, count(*) AS loans_with_offers,
    median(days_to_first_offer) AS median_days_to_first_offer,
    count(first_to_final) AS sold, avg(first_to_final) AS mean_first_to_final,
    0.85::DOUBLE AS threshold, mean_first_to_final < threshold AS needs_review
FROM realization_funnel JOIN canonical_vehicles USING (contract_id)
WHERE vehicle_make IS NOT NULL
GROUP BY vehicle_make
