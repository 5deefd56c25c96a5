-- uses: contracts, repaid
SELECT * FROM (
    SELECT contract_id,
        unnest([
            if(contract_state = 0 AND plan_close_date IS NULL, 'empty_due', NULL),
            if(contract_state = 0 AND contract_date IS NULL, 'empty_issue', NULL),
            if(contract_state = 0 AND plan_close_date <= contract_date, 'nonpositive_term', NULL),
            if(contract_state = 0 AND plan_close_date < '2025-06-20', 'past_due', NULL),
            if(contract_state = 0 AND contract_date > '2025-06-20', 'negative_cycle_day', NULL),
            if(
                id_prev_contract NOT IN (SELECT contract_id FROM contracts)
                    AND contract_id NOT IN (FROM repaid),
                'renewal_no_predecessor', NULL
            )
        ]) AS anomaly,
        contract_date, plan_close_date, id_prev_contract
    FROM contracts
)
WHERE anomaly IS NOT NULL
