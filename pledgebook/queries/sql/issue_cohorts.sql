-- uses: contracts, operations
WITH earning AS (
    SELECT *,
        (SELECT sum(op_perc_sum_main * 0.01) FROM operations WHERE deposit_id = contract_id) AS paid
    FROM contracts
)
SELECT date_trunc('month', contract_date)::DATE AS issue_month,
    count(*) AS loans, sum(principal) AS volume,
    count(*) FILTER (contract_state = 0) AS still_open,
    count(*) FILTER (contract_state IN (1, 2, 3)) AS finished,
    count(*) FILTER (contract_state IN (2, 3)) AS unredeemed,
    unredeemed / nullif(finished, 0) AS unredeemed_share,
    median(contract_close - plan_close_date - 32) FILTER (contract_state = 2)
        AS median_days_to_sell,
    sum(paid) AS interest_paid,
    interest_paid / nullif(volume, 0) AS interest_to_volume
FROM earning
GROUP BY issue_month
