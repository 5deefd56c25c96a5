-- uses: judged_export_lines
SELECT source_blob, 'raw_' || lower(source_table) AS target_table,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_rejected) AS rejected_lines,
    count(loaded) AS loaded_rows,
    min(row_id) AS min_id,
    max(row_id) AS max_id
FROM judged_export_lines
GROUP BY ALL
