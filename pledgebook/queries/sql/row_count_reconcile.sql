-- uses: raw_ids
WITH loaded AS (SELECT source_blob, loaded_at, count(*) AS table_rows FROM raw_ids GROUP BY ALL),
files AS (
    SELECT source_blob, count(*) FILTER (replace(line_text, ' ', '') <> '') AS file_lines
    FROM landing_lines
    WHERE starts_with(source_blob, 'agent/')
    GROUP BY ALL
)
SELECT source_blob, loaded_at, file_lines, table_rows, table_rows - file_lines AS difference,
    CASE
        WHEN table_rows IS NULL THEN 'not_loaded'
        WHEN file_lines IS NULL THEN 'no_file'
        WHEN table_rows = file_lines THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM loaded FULL JOIN files USING (source_blob)
