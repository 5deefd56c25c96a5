-- uses: catalog_match
SELECT contract_id,
    CASE liquidity_class WHEN 'green' THEN 0.85 WHEN 'yellow' THEN 0.90 END AS floor_pct,
    round(principal * floor_pct, 2) AS floor_price
FROM contracts JOIN catalog_match USING (contract_id)
