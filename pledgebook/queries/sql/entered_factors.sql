-- uses: inspection_forms
SELECT request_id, factor.factor_id, factor.entered
FROM (
    SELECT request_id, unnest(form.factors) AS factor, generate_subscripts(form.factors, 1) AS place
    FROM inspection_forms
)
QUALIFY row_number() OVER (PARTITION BY request_id, factor.factor_id ORDER BY place DESC) = 1
