-- uses: contracts, terms_in_force, operations
WITH closings AS (
    SELECT deposit_id AS contract_id, op_date AS closed_on, op_perc_sum_main * 0.01 AS booked
    FROM operations
    WHERE op_vid = 2
    QUALIFY op_id = max(op_id) OVER (PARTITION BY deposit_id)
),
cases AS (
    SELECT *, deposit_sum * (deposit_perc * 100000)::HUGEINT AS per_day,
        coalesce(min_perc_days, 0) AS least_days,
        coalesce((
            SELECT max(op_date) FROM operations
            WHERE deposit_id = contract_id AND op_vid = 0 AND op_date <= closed_on
        ), contract_date) AS renewed_on
    FROM contracts JOIN terms_in_force USING (contract_id) JOIN closings USING (contract_id)
    WHERE contract_state = 1 AND deposit_sum > 0 AND deposit_perc + booked IS NOT NULL
        AND closed_on - contract_date IS NOT NULL
),
amounts AS (
    SELECT *,
        round((per_day * greatest(closed_on - contract_date, least_days) // 30000000)
            ::DECIMAL(24, 0) * 0.001, 2) AS from_issue,
        round((per_day * greatest(closed_on - renewed_on, least_days) // 30000000)
            ::DECIMAL(24, 0) * 0.001, 2) AS from_renewal
    FROM cases
)
SELECT contract_id, coalesce(storage_type = 3, false) AS has_storage,
    booked, from_issue, from_renewal,
    CASE
        WHEN greatest(abs(from_issue - booked), abs(from_renewal - booked)) <= 0.01 THEN 'both'
        WHEN abs(from_issue - booked) <= 0.01 THEN 'issue'
        WHEN abs(from_renewal - booked) <= 0.01 THEN 'renewal'
        ELSE 'neither'
    END AS explained_by,
    (from_renewal - booked) / principal AS gap_share
FROM amounts
