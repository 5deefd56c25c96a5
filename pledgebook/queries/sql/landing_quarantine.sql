-- uses: export_members
WITH faults AS (
    SELECT line_id, source_blob, json_key,
        CASE
            WHEN kind IS NULL THEN 'unknown_key'
            WHEN json_type = 'NULL' THEN NULL
            WHEN kind = 'bigint' AND json_type IN ('BIGINT', 'UBIGINT')
                AND try_cast(text AS BIGINT) IS NOT NULL THEN NULL
            WHEN kind = 'double' AND json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
            WHEN kind = 'decimal' AND regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                AND try_cast(text AS DECIMAL(12, 5)) = try_cast(text AS DECIMAL(38, 25)) THEN NULL
            WHEN kind = 'date' AND strftime(try_cast(text AS DATE), '%Y-%m-%d') = text THEN NULL
            WHEN kind = 'timestamp' AND regexp_full_match(text, '.{19}(\.[0-9]{1,6})?')
                AND strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = text[:19] THEN NULL
            WHEN kind = 'string' AND json_type = 'VARCHAR' THEN NULL
            ELSE 'bad_value'
        END AS reason
    FROM export_members LEFT JOIN declared_columns USING (source_table, json_key)
)
SELECT line_id, source_blob, reason, json_key AS bad_key
FROM faults
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY reason DESC, json_key) = 1
UNION ALL
SELECT line_id, source_blob, 'not_json_object', NULL
FROM export_lines
WHERE object IS NULL AND NOT is_blank
