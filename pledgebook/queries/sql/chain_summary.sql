-- uses: chain_position
SELECT root_id, count(*) AS members, count(*) FILTER (contract_state = 0) AS open_members,
    last(contract_id ORDER BY chain_position, contract_id) AS tip_id,
    max(chain_position) AS depth,
    min(contract_date) AS first_issue, max(plan_close_date) AS last_due,
    last(principal ORDER BY chain_position, contract_id) - first(principal ORDER BY chain_position)
        AS principal_change
FROM chain_position JOIN contracts USING (contract_id)
WHERE root_id IS NOT NULL
GROUP BY root_id
HAVING count(*) > 1
