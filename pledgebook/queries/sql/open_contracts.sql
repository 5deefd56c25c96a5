-- uses: contracts, status_ranges
SELECT c.*, DATE '2025-06-20' - plan_close_date AS offset_days, status, bucket, roles
FROM contracts c
LEFT JOIN status_ranges ON DATE '2025-06-20' - plan_close_date BETWEEN first_offset AND last_offset
WHERE contract_state = 0
