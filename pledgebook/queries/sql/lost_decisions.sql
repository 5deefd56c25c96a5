-- uses: owner_presses
WITH waiting AS (
    SELECT offer_id, min(contract_id) AS contract_id
    FROM offers GROUP BY offer_id HAVING count(decision) = 0
)
SELECT offer_id, contract_id, count(*) AS presses,
    last(decision ORDER BY decided_at, press_id) AS last_decision,
    max(decided_at) AS last_pressed_at
FROM waiting JOIN owner_presses USING (offer_id)
GROUP BY offer_id, contract_id
HAVING count(confirmed_at) = 0
