-- uses: raw_ids
SELECT table_name, row_id, max(loaded_at) AS loaded_at,
    arg_max(source_blob, loaded_at) AS source_blob,
    count(*) AS raw_rows,
    count(DISTINCT loaded_at) AS loads_seen,
    max(loaded_at) = max(max(loaded_at)) OVER (PARTITION BY table_name) AS in_newest_load
FROM raw_ids
GROUP BY table_name, row_id
