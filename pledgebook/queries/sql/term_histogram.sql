-- uses: contracts, repaid
WITH dated AS (
    SELECT plan_close_date - contract_date AS term_days, contract_state,
        id_prev_contract IS NOT NULL OR contract_id IN (FROM repaid) AS is_renewed
    FROM contracts
    WHERE term_days IS NOT NULL
)
SELECT term_days, count(*) AS contracts,
    count(*) FILTER (contract_state = 0 AND is_renewed) AS open_renewed,
    count(*) FILTER (contract_state = 0 AND NOT is_renewed) AS open_not_renewed,
    count(*) / sum(count(*)) OVER () AS history_share
FROM dated
GROUP BY term_days
