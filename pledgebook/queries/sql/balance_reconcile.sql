-- uses: accrual_balance
WITH screen AS (
    SELECT split_part(line_text, ',', 1)::BIGINT AS contract_id,
        arg_max(split_part(line_text, ',', 2), line_id)::DECIMAL(20, 2) AS screen_amount
    FROM landing_lines
    WHERE starts_with(source_blob, 'inbox/balances/')
        AND regexp_full_match(line_text, '[0-9]{1,18},[0-9]{1,12}\.[0-9]{2}')
    GROUP BY ALL
)
SELECT contract_id, screen_amount, balance_a - screen_amount AS gap_a,
    balance_b - screen_amount AS gap_b, gap_b / nullif(principal, 0) AS gap_share,
    CASE
        WHEN confirmed IS NULL THEN 'screen_only'
        WHEN screen_amount IS NULL THEN 'not_on_screen'
        WHEN balance_a IS NULL THEN 'excluded'
        WHEN gap_a BETWEEN -1 AND 1 THEN 'match_a'
        WHEN gap_b BETWEEN -1 AND 1 THEN 'match_b'
        ELSE 'mismatch'
    END AS verdict
FROM accrual_balance FULL JOIN screen USING (contract_id)
