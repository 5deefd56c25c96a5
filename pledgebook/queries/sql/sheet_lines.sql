-- uses: csv_lines
SELECT line_id, source_blob, source_row,
    [
        regexp_replace(
            if(source_row = 1, ltrim(cell, chr(65279)), cell),
            '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
        )
        FOR cell IN cells || ['', '', '', '', '']
    ] AS cells
FROM csv_lines
WHERE starts_with(source_blob, 'inbox/catalog/')
