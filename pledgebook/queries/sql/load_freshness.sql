-- uses: raw_ids
WITH loads AS (
    SELECT table_name, loaded_at, count(*) AS row_count, count(DISTINCT source_blob) AS file_count,
        lead(loaded_at) OVER (PARTITION BY table_name ORDER BY loaded_at) AS next_load,
        epoch_us(coalesce(next_load, TIMESTAMPTZ '2025-06-20 02:00:00+00')) - epoch_us(loaded_at)
            AS age_micros
    FROM raw_ids
    GROUP BY table_name, loaded_at
)
SELECT table_name, loaded_at, row_count, file_count, next_load IS NULL AS is_latest,
    floor(age_micros / 60e6)::BIGINT AS age_minutes,
    age_micros > 26 * 3600e6 AS is_stale,
    count(*) OVER (PARTITION BY loaded_at) = 6 AS in_all_tables
FROM loads
