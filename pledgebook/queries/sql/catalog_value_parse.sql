-- uses: sheet_lines
WITH cleaned AS (
    SELECT line_id, lower(cells[3]) AS class_cell, lower(cells[4]) AS ltv_cell,
        lower(cells[5]) AS price_cell,
        ['', '—', '-', '–', 'n/a', 'нет', 'не берём', 'не берем'] AS blanks,
        regexp_replace(replace(ltv_cell, ',', '.'), '[% ]', '', 'g') AS ltv_text,
        string_split(regexp_replace(price_cell, '[^0-9,.-]', '', 'g'), ',') AS parts,
        if(
            len(parts) = 2 AND length(parts[2]) <> 3 AND NOT contains(price_cell, '.'),
            parts[1] || '.' || parts[2], array_to_string(parts, '')
        ) AS price_text
    FROM sheet_lines
    WHERE source_row > 1
),
numbers AS (
    SELECT *,
        try_cast(regexp_extract(ltv_text, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(34, 20)) AS typed,
        if(typed > 1, typed * 0.01, typed) AS ltv,
        try_cast(regexp_extract(price_text, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(34, 18)) AS price
    FROM cleaned
)
SELECT line_id,
    CASE
        WHEN regexp_matches(class_cell, '🟢|зелёный|зеленый|green|высокая') THEN 'green'
        WHEN regexp_matches(class_cell, '🟡|жёлтый|желтый|yellow|средняя') THEN 'yellow'
        WHEN regexp_matches(class_cell, '🔴|красный|red|стоп') THEN 'red'
    END AS liquidity_class,
    CASE WHEN ltv_cell IN blanks THEN 'blank' WHEN ltv > 0 AND ltv <= 1 THEN 'ok' ELSE 'bad' END
        AS ltv_state,
    CASE WHEN ltv_state = 'ok' THEN round(ltv, 4) END AS ltv_max,
    CASE WHEN price_cell IN blanks THEN 'blank'
        WHEN price >= 0 AND price < 1000000000000 THEN 'ok' ELSE 'bad' END AS price_state,
    CASE WHEN price_state = 'ok' THEN round(price, 2) END AS buyout_price
FROM numbers
