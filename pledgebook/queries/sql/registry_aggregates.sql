-- uses: open_contracts
SELECT label AS status, count(contract_id) AS loans,
    count(*) FILTER (status = 'realization') AS in_realization,
    sum(principal) AS loan_amount,
    count(contract_id) - count(principal) AS without_amount
FROM (SELECT status AS label FROM status_ranges UNION ALL VALUES ('unknown'), ('total'))
LEFT JOIN open_contracts ON label IN ('total', coalesce(status, 'unknown'))
GROUP BY label
