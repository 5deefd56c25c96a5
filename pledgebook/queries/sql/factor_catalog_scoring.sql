-- uses: assessment_gate, factor_catalog_import
WITH hits AS (
    SELECT request_id, factor_id, source_row, is_stop,
        try_cast(regexp_extract(entered, '^[0-9]{1,9}$') AS INT) AS n,
        round(discount::DECIMAL(12, 4)
            * CASE factor_id WHEN 'body' THEN 1.2 WHEN 'owners' THEN 0.8 ELSE 1 END, 4) AS cut
    FROM entered_factors JOIN factor_catalog_import USING (factor_id)
    WHERE n BETWEEN coalesce(band_low, n) AND coalesce(band_high, n)
),
stops AS (
    SELECT request_id, arg_min(factor_id, source_row) AS banded_stop
    FROM hits WHERE is_stop GROUP BY request_id
),
applied AS (
    SELECT request_id, list(factor_id ORDER BY factor_id) AS ids, sum(cut) AS summed
    FROM (SELECT request_id, factor_id, arg_max(cut, source_row) AS cut FROM hits GROUP BY ALL)
    GROUP BY request_id
)
SELECT request_id,
    if(verdict = 'not_running', verdict, banded_stop) AS stop_factor,
    if(stop_factor IS NULL, coalesce(ids, []), NULL) AS factor_ids,
    if(stop_factor IS NULL, coalesce(summed, 0), NULL)::DECIMAL(12, 4) AS total_discount,
    CASE WHEN buyout_price + total_discount + ltv_max IS NOT NULL THEN
        greatest(round(buyout_price::DECIMAL(20, 2) * (1 + total_discount) * ltv_max, 2), 0)
    END AS max_loan
FROM inspection_forms
JOIN assessment_gate USING (request_id)
LEFT JOIN stops USING (request_id)
LEFT JOIN applied USING (request_id)
WHERE verdict IN ('accepted', 'not_running')
