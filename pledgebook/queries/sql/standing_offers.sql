SELECT * FROM offers
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY decided_at DESC NULLS LAST) = 1
