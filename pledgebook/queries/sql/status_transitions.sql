-- uses: status_ranges
WITH daily AS (
    SELECT contract_id, contract_state, plan_close_date,
        timezone('UTC', loaded_at)::DATE AS snapshot_date
    FROM raw_contracts
    QUALIFY row_number() OVER (PARTITION BY contract_id, snapshot_date ORDER BY loaded_at DESC) = 1
),
rated AS (
    SELECT daily.*,
        CASE WHEN contract_state = 0 THEN coalesce(status, 'unknown') ELSE 'not_open' END AS status
    FROM daily
    LEFT JOIN status_ranges ON snapshot_date - plan_close_date BETWEEN first_offset AND last_offset
)
SELECT later.contract_id, later.snapshot_date, earlier.snapshot_date AS previous_date,
    earlier.status AS from_status, later.status AS to_status,
    later.plan_close_date IS DISTINCT FROM earlier.plan_close_date AS due_moved
FROM rated later
ASOF JOIN rated earlier
    ON later.contract_id = earlier.contract_id AND later.snapshot_date > earlier.snapshot_date
WHERE later.status <> earlier.status
