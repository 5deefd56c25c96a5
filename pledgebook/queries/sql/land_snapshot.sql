-- uses: newest_export
WITH widths AS (SELECT source_table, count(*) AS width FROM declared_columns GROUP BY ALL),
filled AS (
    SELECT line_id, count(*) AS cells FROM export_members WHERE json_type <> 'NULL' GROUP BY ALL
)
SELECT 'raw_' || lower(source_table) AS target_table,
    (SELECT max(snapshot_date) FROM export_lines) AS snapshot_date,
    count(DISTINCT source_blob) AS file_count,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_rejected) AS rejected_lines,
    count(loaded) AS loaded_rows,
    count(DISTINCT row_id) AS distinct_ids,
    coalesce(sum(width - coalesce(cells, 0)) FILTER (loaded IS NOT NULL), 0)::BIGINT AS null_cells
FROM widths LEFT JOIN newest_export USING (source_table) LEFT JOIN filled USING (line_id)
GROUP BY source_table
