SELECT assessment_id, coalesce(len(applied_factors), 0) AS factor_count,
    coalesce(list_sum(discounts), 0) AS summed_discount,
    total_discount - summed_discount AS gap,
    CASE WHEN total_discount IS NULL THEN 'no_total' WHEN gap = 0 THEN 'ok'
        WHEN total_discount = -summed_discount THEN 'sign_flipped' ELSE 'mismatch' END AS verdict,
    [f.factor_id FOR f IN applied_factors IF f.discount = list_min(discounts) AND f.discount < 0][1]
        AS deepest_factor
FROM (SELECT DISTINCT *, [f.discount FOR f IN applied_factors] AS discounts FROM assessments)
