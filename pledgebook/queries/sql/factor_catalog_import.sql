-- uses: csv_lines
WITH lines AS (
    SELECT source_row, [lower(trim(cell, ' ')) FOR cell IN cells] AS typed,
        typed || ['', '', '', '', ''] AS cell,
        first(typed) OVER (ORDER BY source_row)
            = ['factor_id', 'kind', 'low', 'high', 'discount', 'stop'] AS has_good_header,
        try_cast(regexp_extract(
            replace(replace(cell[5], '%', ''), ',', '.'), '^-?[0-9]+(\.[0-9]+)?$'
        ) AS DECIMAL(34, 20)) AS percentage
    FROM csv_lines
    WHERE source_blob = 'inbox/factor_catalog.csv'
),
judged AS (
    SELECT *,
        CASE
            WHEN NOT has_good_header THEN 'bad_header'
            WHEN cell[1] = '' THEN 'empty_id'
            WHEN cell[2] NOT IN ('flag', 'scale', 'range') THEN 'bad_kind'
            WHEN NOT regexp_full_match(cell[3] || ':' || cell[4], '[0-9]{0,9}:[0-9]{0,9}')
                OR try_cast(cell[3] AS BIGINT) > try_cast(cell[4] AS BIGINT) THEN 'bad_band'
            WHEN percentage BETWEEN -100 AND 0 THEN 'accepted'
            ELSE 'bad_discount'
        END AS verdict
    FROM lines
    WHERE if(has_good_header, source_row > 1 AND array_to_string(cell, '') <> '', source_row = 1)
)
SELECT source_row, verdict, cell[1] AS factor_id, cell[2] AS kind,
    try_cast(cell[3] AS BIGINT) AS band_low, try_cast(cell[4] AS BIGINT) AS band_high,
    round(percentage * 0.01, 4) AS discount, cell[6] = '1' AS is_stop
FROM judged WHERE verdict = 'accepted'
UNION ALL BY NAME
SELECT source_row, verdict FROM judged WHERE verdict <> 'accepted'
