-- uses: assessment_gate
WITH cuts AS (
    SELECT request_id, try_cast(regexp_extract(entered, '^[0-9]{1,9}$') AS INT) AS n,
        CASE
            WHEN n IS NULL THEN NULL
            WHEN factor_id = 'body' THEN [0, 3, 7, 15, 20][n]
            WHEN factor_id = 'thickness' THEN if(n < 200, 0, if(n <= 400, 5, 15))
            WHEN factor_id = 'mileage' THEN if(n < 80000, 0, if(n <= 150000, 5, 10))
            WHEN factor_id = 'owners' THEN [0, 3, 7][least(n, 3)]
        END AS cut
    FROM entered_factors
)
SELECT request_id, contract_id,
    coalesce(vin, 'VEH-' || strftime(timezone('UTC', received_at), '%Y%m%d') || '-' || plate)
        AS vehicle_id,
    count(cut) AS factor_count,
    coalesce(sum(cut * -0.01), 0) AS total_discount,
    buyout_price AS base_price,
    round(buyout_price * (1 + total_discount) * ltv_max, 2) AS max_loan,
    NOT f.in_catalog AS policy_deviation
FROM inspection_forms f JOIN assessment_gate USING (request_id) LEFT JOIN cuts USING (request_id)
WHERE verdict = 'accepted'
GROUP BY request_id, contract_id, vehicle_id, buyout_price, ltv_max, f.in_catalog
