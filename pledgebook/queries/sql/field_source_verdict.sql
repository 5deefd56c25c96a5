-- uses: newest_export, field_values
WITH entries AS (
    SELECT source_table, row_id, arg_max(loaded, line_id) AS entry
    FROM newest_export
    WHERE row_id IS NOT NULL
    GROUP BY ALL
),
fields AS (
    SELECT f.row_id AS id_field, f.entry ->> 'NAME' AS name, t.entry ->> 'DBTABLE' AS object_table,
        count(v.id) AS value_rows, count(*) FILTER (is_filled) AS filled_rows
    FROM entries f
    LEFT JOIN entries t
        ON t.source_table = 'TABLES_TABLE' AND t.row_id = (f.entry ->> 'ID_OBJ_TABLE')::BIGINT
    LEFT JOIN field_values v ON v.id_field = f.row_id
    WHERE f.source_table = 'DIR_CUSTOM_FIELDS'
    GROUP BY ALL
)
SELECT topic, id_field,
    if(starts_with(name, '&$DIR_CUSTOM_FIELDS.') AND ends_with(name, '#&'), name[21:-3], name)
        AS field_name,
    object_table, value_rows, filled_rows,
    CASE WHEN id_field IS NULL THEN 'not_found' WHEN filled_rows > 0 THEN 'source'
        ELSE 'rejected' END AS verdict
FROM (VALUES
    ('make', 'MARK|BRAND'),
    ('model', 'MODEL'),
    ('year', 'YEAR|GOD'),
    ('plate', 'NUM|GOSNOM|REG|PLATE'),
    ('vin', 'VIN|AUTO'),
    ('sale_price', 'SALE|PRICE|REALIZ|SOLD')
) AS topics (topic, fragments)
LEFT JOIN fields ON regexp_matches(name, fragments)
