-- uses: export_lines
SELECT line_id, source_blob, source_table, member.key AS json_key, member.type AS json_type,
    member.value ->> '$' AS text
FROM export_lines, json_each(object) AS member
QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
