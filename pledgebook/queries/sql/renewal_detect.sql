-- uses: contracts
SELECT contract_id, id_prev_contract IS NOT NULL AS by_reopen,
    if(by_reopen, contract_date, NULL) AS reopen_date,
    count(op_id) > 0 AS by_payment, count(DISTINCT op_id) AS payments, max(op_date) AS payment_date,
    by_reopen OR by_payment AS renewed,
    greatest(reopen_date, payment_date) AS renewed_date
FROM contracts LEFT JOIN raw_operations ON deposit_id = contract_id AND op_vid = 0
GROUP BY contract_id, id_prev_contract, contract_date
