-- uses: canonical_vehicles
WITH RECURSIVE links AS (
    SELECT c.contract_id AS a, p.contract_id AS b
    FROM contracts c JOIN contracts p ON p.contract_id = c.id_prev_contract
    UNION
    SELECT contract_id, min(contract_id) OVER (PARTITION BY vin)
    FROM canonical_vehicles WHERE length(vin) = 17
    UNION
    SELECT contract_id, min(contract_id) OVER (PARTITION BY plate)
    FROM canonical_vehicles WHERE length(plate) >= 6
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
    SELECT contract_id, contract_id AS origin
    FROM contracts
    WHERE NOT EXISTS (FROM edges WHERE a = contract_id AND b < a)
    UNION
    SELECT b, origin FROM reach JOIN edges ON a = contract_id WHERE b > origin
)
SELECT contract_id, group_id, count(*) OVER whole AS group_size,
    count(*) FILTER (id_prev_contract IS NULL) OVER whole AS fresh_pledges,
    count(*) FILTER (contract_state = 0) OVER whole AS open_contracts
FROM contracts
JOIN (SELECT contract_id, min(origin) AS group_id FROM reach GROUP BY ALL) USING (contract_id)
WINDOW whole AS (PARTITION BY group_id)
