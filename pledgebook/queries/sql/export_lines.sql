-- uses: declared_columns
SELECT *,
    regexp_extract(source_blob, '([^/]*)\.ndjson$', 1) AS source_table,
    try_cast(split_part(source_blob, '/', 2) AS DATE) AS snapshot_date,
    replace(line_text, ' ', '') = '' AS is_blank,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END
        AS object
FROM landing_lines
WHERE starts_with(source_blob, 'agent/')
    AND source_table IN (SELECT d.source_table FROM declared_columns d)
