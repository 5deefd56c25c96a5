-- uses: operations
WITH history AS (
    SELECT op_id, min(loaded_at) AS first_loaded_at,
        count(DISTINCT (deposit_id, op_vid, op_date, op_sum, op_perc_sum_main)) AS versions
    FROM raw_operations
    GROUP BY op_id
)
SELECT op_id, deposit_id, op_vid, op_date, op_sum, op_perc_sum_main,
    first_loaded_at, loaded_at AS last_loaded_at,
    loaded_at < max(loaded_at) OVER () AS is_deleted,
    versions > 1 AS was_corrected
FROM operations JOIN history USING (op_id)
