-- uses: export_members
WITH objects AS (SELECT * FROM export_lines WHERE object IS NOT NULL),
drifts AS (
    SELECT source_blob, json_key, 'unknown' AS drift, line_id
    FROM export_members ANTI JOIN declared_columns USING (source_table, json_key)
    UNION ALL
    SELECT source_blob, json_key, 'absent', line_id
    FROM objects
    JOIN declared_columns USING (source_table)
    ANTI JOIN export_members USING (line_id, json_key)
)
SELECT source_blob, json_key, drift, count(*) AS affected_lines, min(line_id) AS first_line_id,
    (SELECT count(*) FROM objects o WHERE o.source_blob = d.source_blob) AS object_lines
FROM drifts d
GROUP BY source_blob, json_key, drift
