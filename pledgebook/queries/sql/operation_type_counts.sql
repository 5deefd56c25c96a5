-- uses: operations
WITH busiest AS (
    SELECT op_vid, deposit_id, count(*) AS entries
    FROM operations
    WHERE deposit_id IS NOT NULL
    GROUP BY op_vid, deposit_id
    QUALIFY row_number() OVER (PARTITION BY op_vid ORDER BY entries DESC, deposit_id) = 1
)
SELECT o.op_vid, count(*) AS operations, count(DISTINCT o.deposit_id) AS contracts,
    b.deposit_id AS busiest_contract, b.entries AS busiest_operations,
    sum(op_sum * 0.01) AS principal_moved, sum(op_perc_sum_main * 0.01) AS interest_paid
FROM operations o LEFT JOIN busiest b ON o.op_vid IS NOT DISTINCT FROM b.op_vid
GROUP BY ALL
