SELECT factor_id, count(*) AS applied, count(*) FILTER (discount < 0) AS cuts,
    avg(discount) AS mean_discount,
    round(-sum(discount * base_price::DECIMAL(20, 2)), 2) AS value_cut,
    rank() OVER (ORDER BY cuts DESC) AS cut_rank
FROM (
    SELECT base_price, unnest(applied_factors, recursive := true)
    FROM (SELECT DISTINCT * FROM assessments)
)
GROUP BY factor_id
