-- uses: floors, valuation_as_of, accrual_balance
SELECT contract_id, DATE '2025-06-20' AS calc_date, offset_days - 32 AS days_since_default,
    days_since_default * 0.001 AS depreciation_coeff, floor_pct, floor_price,
    CASE WHEN base_price IS NOT NULL
        THEN round(greatest(base_price * (1 - depreciation_coeff), floor_price, 0), 2)
    END AS realization_price,
    b.principal + interest + penalty_a AS balance_amount,
    false AS balance_confirmed
FROM open_contracts
JOIN floors USING (contract_id)
JOIN valuation_as_of USING (contract_id)
JOIN accrual_balance b USING (contract_id)
WHERE offset_days >= 32
