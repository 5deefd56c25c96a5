-- uses: contracts, operations
WITH windows AS (
    SELECT day::DATE AS window_end, (day - INTERVAL 1 YEAR)::DATE + 1 AS window_start
    FROM generate_series(DATE '2020-01-20', DATE '2025-06-20', INTERVAL 1 MONTH) AS days (day)
),
members AS (
    SELECT window_end, contract_id,
        id_prev_contract IS NOT NULL OR EXISTS (
            FROM operations
            WHERE deposit_id = contract_id AND op_vid = 0
                AND op_date BETWEEN window_start AND window_end
        ) AS is_renewed
    FROM windows LEFT JOIN contracts ON contract_date BETWEEN window_start AND window_end
)
SELECT window_end, count(contract_id) AS contracts, count(*) FILTER (is_renewed) AS renewed,
    renewed / nullif(count(contract_id), 0) AS renewal_rate
FROM members
GROUP BY window_end
