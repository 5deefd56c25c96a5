WITH seen AS (
    SELECT DISTINCT contract_id, contract_state, plan_close_date, deposit_sum, loaded_at
    FROM raw_contracts
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at) - row_number() OVER (
            PARTITION BY contract_id, contract_state, plan_close_date, deposit_sum
            ORDER BY loaded_at
        ) AS island
    FROM seen
)
SELECT contract_id, row_number() OVER by_start AS version_no,
    contract_state, plan_close_date, deposit_sum,
    min(loaded_at) AS valid_from,
    lead(min(loaded_at)) OVER by_start AS valid_to,
    max(loaded_at) AS last_seen_at,
    count(*) AS loads
FROM islands
GROUP BY contract_id, contract_state, plan_close_date, deposit_sum, island
WINDOW by_start AS (PARTITION BY contract_id ORDER BY min(loaded_at))
