-- uses: stream_offer_decisions
WITH waiting AS (
    SELECT offer_id, min(contract_id) AS contract_id
    FROM offers GROUP BY offer_id HAVING count(decision) = 0
)
SELECT offer_id, contract_id, press_id, decision, decided_by, decided_at,
    count(*) OVER (PARTITION BY offer_id) - 1 AS ignored_presses
FROM waiting JOIN owner_presses USING (offer_id)
QUALIFY press_id IN (SELECT press_id FROM stream_offer_decisions)
