-- uses: fingerprint_lines
WITH definitions AS (
    SELECT source_blob, cells[1] AS table_name, cells[3] AS column_name,
        arg_max(concat_ws(',', cells[2], cells[4], cells[5], cells[6]), line_id) AS definition
    FROM fingerprint_lines
    WHERE len(cells) = 6
    GROUP BY ALL
),
probes AS (SELECT DISTINCT source_blob FROM fingerprint_lines WHERE source_blob LIKE 'probe/%'),
wanted AS (
    SELECT p.source_blob, table_name, column_name, definition AS expected
    FROM probes p JOIN definitions d ON d.source_blob = 'config/fingerprint.csv'
),
differences AS (
    SELECT source_blob, table_name, column_name,
        CASE WHEN expected IS NULL THEN 'added' WHEN definition IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
        expected, definition AS measured
    FROM wanted
    FULL JOIN (FROM definitions WHERE source_blob LIKE 'probe/%')
        USING (source_blob, table_name, column_name)
    WHERE expected IS DISTINCT FROM definition
)
SELECT source_blob, table_name, column_name, coalesce(difference, 'none') AS difference,
    expected, measured
FROM probes LEFT JOIN differences USING (source_blob)
