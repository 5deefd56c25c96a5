-- uses: owner_presses
SELECT offer_id, press_id, decision, decided_at, confirmed_at,
    count(*) OVER (PARTITION BY offer_id) AS confirmed_presses
FROM owner_presses
WHERE confirmed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY decided_at, press_id) = 1
