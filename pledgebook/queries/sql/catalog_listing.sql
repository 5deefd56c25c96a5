SELECT entry_no, row_number() OVER (ORDER BY make, model, entry_no) AS list_position,
    make, model, liquidity_class, ltv_max, buyout_price, price_source,
    round(ltv_max * buyout_price::DECIMAL(20, 2), 2) AS max_loan_by_catalog,
    EXISTS (FROM vehicle_catalog WHERE price_source = 'synthetic') AS synthetic_marker
FROM vehicle_catalog
