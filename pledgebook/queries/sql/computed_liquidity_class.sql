-- uses: portfolio_mart
SELECT vehicle_make, vehicle_model, finished, unredeemed_share, median_days_to_sell,
    liquidity_class AS catalog_class,
    0.10::DOUBLE AS yellow_share, 0.25::DOUBLE AS red_share, 30 AS yellow_days, 60 AS red_days,
    CASE
        WHEN finished = 0 THEN NULL
        WHEN unredeemed_share >= red_share OR median_days_to_sell >= red_days THEN 'red'
        WHEN unredeemed_share >= yellow_share OR median_days_to_sell >= yellow_days THEN 'yellow'
        ELSE 'green'
    END AS computed_class
FROM portfolio_mart LEFT JOIN catalog_names USING (vehicle_make, vehicle_model)
WHERE vehicle_model IS NOT NULL
