SELECT line_id, source_blob, string_split(line_text, ',') AS cells
FROM landing_lines
WHERE source_blob = 'config/fingerprint.csv' OR starts_with(source_blob, 'probe/')
