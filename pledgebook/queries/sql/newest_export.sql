-- uses: judged_export_lines
SELECT * FROM judged_export_lines
WHERE snapshot_date = (SELECT max(snapshot_date) FROM export_lines)
