-- uses: chain_position, canonical_vehicles
WITH RECURSIVE line AS (
    SELECT contract_id, contract_id AS member, 0 AS steps, chain_end FROM chain_position
    UNION ALL
    SELECT l.contract_id, c.id_prev_contract, steps + 1, chain_end
    FROM line l JOIN contracts c ON c.contract_id = l.member
    WHERE chain_end <> 'cycle'
),
donors AS (
    SELECT l.contract_id, member AS donor_id, vehicle_id
    FROM line l JOIN canonical_vehicles v ON v.contract_id = member AND vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.contract_id ORDER BY vin IS NULL, steps DESC) = 1
)
SELECT contract_id, v.vehicle_id AS own_vehicle_id, donor_id, d.vehicle_id,
    coalesce(vin <> d.vehicle_id, false) AS vin_conflict
FROM canonical_vehicles v LEFT JOIN donors d USING (contract_id)
