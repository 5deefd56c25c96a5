-- uses: fingerprint_lines, raw_columns
WITH listed AS (
    SELECT source_blob AS fingerprint, 'raw_' || lower(cells[1]) AS table_name,
        lower(cells[3]) AS column_name,
        CASE
            WHEN cells[4] IN ('7', '8') OR cells[4] = '16' AND cells[6] = '0' THEN 'bigint'
            WHEN cells[4] = '16' AND regexp_full_match(cells[6], '-[0-9]+') THEN 'decimal'
            WHEN cells[4] = '12' THEN 'date'
            WHEN cells[4] = '27' THEN 'double'
            WHEN cells[4] = '35' THEN 'timestamp'
            WHEN cells[4] = '37' THEN 'string'
        END AS kind
    FROM fingerprint_lines
    WHERE len(cells) = 6
),
live AS (
    SELECT unnest((SELECT list(DISTINCT source_blob) FROM fingerprint_lines)) AS fingerprint, *
    FROM raw_columns
),
expected AS (
    FROM listed WHERE kind IS NOT NULL
    UNION SELECT fingerprint, table_name, 'loaded_at', 'timestamp' FROM live
    UNION SELECT fingerprint, table_name, 'source_blob', 'string' FROM live
),
findings AS (
    SELECT DISTINCT *, 'unknown' AS side FROM listed WHERE kind IS NULL
    UNION ALL SELECT *, 'expected' FROM (FROM expected EXCEPT FROM live)
    UNION ALL SELECT *, 'live' FROM (FROM live EXCEPT FROM expected)
)
SELECT fingerprint, table_name AS target_table,
    count(*) FILTER (side = 'unknown') AS unknown_types,
    count(*) FILTER (side = 'expected') AS only_expected,
    count(*) FILTER (side = 'live') AS only_live,
    CASE WHEN unknown_types > 0 THEN 'unknown_type' WHEN count(side) > 0 THEN 'mismatch'
        ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT fingerprint, table_name FROM live)
LEFT JOIN findings USING (fingerprint, table_name)
GROUP BY fingerprint, table_name
