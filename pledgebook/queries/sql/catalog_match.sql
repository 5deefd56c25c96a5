-- uses: canonical_vehicles
SELECT contract_id, vehicle_make, vehicle_model, entry_no IS NOT NULL AS in_catalog,
    entry_no, liquidity_class, ltv_max, buyout_price
FROM canonical_vehicles LEFT JOIN catalog_names USING (vehicle_make, vehicle_model)
