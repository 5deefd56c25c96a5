-- uses: open_contracts, repaid
WITH placed AS (
    SELECT contract_id, contract_date, plan_close_date,
        unnest([coalesce(bucket, 'no_due_date'), 'all']) AS bucket,
        id_prev_contract IS NOT NULL OR contract_id IN (FROM repaid) AS is_renewed
    FROM open_contracts
)
SELECT bucket, count(contract_id) AS contracts, count(*) FILTER (is_renewed) AS renewed,
    avg(is_renewed::INT) AS renewal_share,
    count(contract_id) - count(contract_date) AS no_issue_date,
    count(*) FILTER (plan_close_date <= contract_date) AS nonpositive_term
FROM (SELECT bucket FROM status_ranges UNION ALL VALUES ('no_due_date'), ('all'))
LEFT JOIN placed USING (bucket)
GROUP BY bucket
