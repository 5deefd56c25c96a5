-- uses: contracts, operations
WITH entries AS (
    SELECT op_id, contract_id, op_date, op_vid, principal, op_rest_base,
        CASE WHEN op_vid = 4 THEN 0.01 WHEN op_vid IN (0, 1, 2) THEN -0.01 ELSE 0 END
            * coalesce(op_sum, 0) AS principal_change,
        list_sum(
            [0, op_perc_sum_main, op_perc_sum_add, op_storage_sum, op_penalty_sum, op_insure_sum]
        )::DECIMAL(22, 0) * 0.01 AS charges
    FROM operations JOIN contracts ON deposit_id = contract_id
)
SELECT op_id, contract_id, row_number() OVER so_far AS seq, op_date, op_vid, principal_change,
    principal + sum(principal_change) OVER so_far AS principal_after,
    sum(charges) OVER so_far AS charges_paid,
    principal_after - op_rest_base * 0.01 AS rest_gap
FROM entries
WINDOW so_far AS (PARTITION BY contract_id ORDER BY op_date NULLS LAST, op_id)
