-- uses: open_contracts, terms_in_force
-- DuckDB divides decimals as doubles, so rates are scaled to whole numbers first.
WITH days AS (
    SELECT contract_id, principal, is_penal_from_ret_sum,
        coalesce(penalty_perc, 0) AS penalty_rate,
        if(id_term + offset_days IS NULL OR contract_date IS NULL, NULL, deposit_sum)::HUGEINT
            AS cents,
        greatest(offset_days - coalesce(penalty_days, 0), 0) AS late,
        DATE '2025-06-20' - contract_date AS elapsed,
        cents * (coalesce(deposit_perc, 0) * 100000)::HUGEINT
            * greatest(elapsed - if(is_perc_stop_w_pen = 1, late, 0), coalesce(min_perc_days, 0))
            AS for_interest,
        cents * (if(storage_type = 3, coalesce(storage_val, 0), 0) * 100000)::HUGEINT * greatest(
            elapsed - if(is_storage_stop_w_pen = 1, late, 0), coalesce(storage_min_days, 0)
        ) AS for_storage
    FROM open_contracts LEFT JOIN terms_in_force USING (contract_id)
),
charges AS (
    SELECT *,
        round((for_interest // 30000000)::DECIMAL(24, 0) * 0.001, 2) AS interest,
        round((for_storage // 30000000)::DECIMAL(24, 0) * 0.001, 2) AS storage,
        principal + interest * if(is_penal_from_ret_sum = 1, 1, 0) AS base
    FROM days
)
SELECT contract_id, principal, interest, storage,
    round(base * penalty_rate * 0.01 * late, 2) AS penalty_a,
    round(base * (0.003 * late + if(late > 0, 0.025, 0)), 2) AS penalty_b,
    principal + interest + storage + penalty_a AS balance_a,
    principal + interest + storage + penalty_b AS balance_b,
    false AS confirmed
FROM charges
