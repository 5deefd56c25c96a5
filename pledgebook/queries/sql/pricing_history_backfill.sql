-- uses: open_contracts, floors, priced_assessments
WITH days AS (
    SELECT contract_id, plan_close_date, unnest(range(offset_days - 31))::INT AS days_since_default
    FROM open_contracts
    WHERE offset_days >= 32
)
SELECT d.contract_id, plan_close_date + 32 + days_since_default AS calc_date, days_since_default,
    base_price, floor_price,
    CASE WHEN base_price IS NOT NULL THEN round(
        greatest(base_price::DECIMAL(20, 2) * (1 - 0.001 * days_since_default), floor_price, 0), 2
    ) END AS realization_price
FROM days d
JOIN floors USING (contract_id)
LEFT JOIN priced_assessments a
    ON a.contract_id = d.contract_id AND assessed_on <= plan_close_date + 32 + days_since_default
QUALIFY row_number() OVER (
    PARTITION BY d.contract_id, days_since_default
    ORDER BY
        if(assessed_on <= plan_close_date + 16, (created_at, assessment_id), NULL) DESC NULLS LAST,
        created_at, assessment_id
) = 1
