-- uses: canonical_vehicles, states
WITH cells AS (
    SELECT contract_state, parse_class,
        unnest(['vehicle_id', 'vehicle_make', 'vehicle_model', 'vehicle_year', 'status_raw'])
            AS name,
        unnest([vehicle_id, vehicle_make, vehicle_model, NULL, code]) AS value
    FROM contracts
    JOIN canonical_vehicles USING (contract_id)
    LEFT JOIN states ON state_id = contract_state
),
lines AS (
    SELECT unnest(['all', 'open']) AS scope, column_name
    FROM unnest(['vehicle_id', 'vehicle_make', 'vehicle_model', 'vehicle_year', 'status_raw'])
        AS names (column_name)
)
SELECT scope, column_name, count(value) AS filled,
    count(*) FILTER (name IN ('vehicle_make', 'vehicle_model') AND parse_class = 'unparsed')
        AS unparsed,
    count(name) - filled - unparsed AS missing,
    filled / nullif(count(name), 0) AS filled_share
FROM lines LEFT JOIN cells ON name = column_name AND (scope = 'all' OR contract_state = 0)
GROUP BY scope, column_name
