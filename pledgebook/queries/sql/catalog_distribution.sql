SELECT
    CASE WHEN grouping(liquidity_class) = 0 THEN 'liquidity_class'
        WHEN grouping(price_source) = 0 THEN 'price_source' ELSE 'total' END AS dimension,
    coalesce(liquidity_class, price_source) AS label,
    count(*) AS row_count,
    count(*) FILTER (price_source = 'synthetic') AS synthetic_rows
FROM vehicle_catalog
GROUP BY GROUPING SETS (liquidity_class, price_source, ())
