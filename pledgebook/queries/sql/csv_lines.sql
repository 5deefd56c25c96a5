SELECT line_id, source_blob,
    row_number() OVER (PARTITION BY source_blob ORDER BY line_id) AS source_row,
    [
        replace(regexp_replace(cell, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"')
        FOR cell IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*")*)', 1)
    ] AS cells
FROM landing_lines
WHERE starts_with(source_blob, 'inbox/')
