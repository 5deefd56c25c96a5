-- uses: raw_columns
SELECT upper(table_name[5:]) AS source_table, upper(column_name) AS json_key, kind
FROM raw_columns
WHERE column_name NOT IN ('loaded_at', 'source_blob')
UNION ALL
SELECT source_table, unnest(string_split(json_keys, ' ')), kind
FROM (VALUES
    ('DIR_CUSTOM_FIELDS', 'bigint', 'ID ID_OBJ_TABLE SORT_ORDER ID_SUB_TYPE FIELD_TYPE'),
    ('DIR_CUSTOM_FIELDS', 'bigint', 'IS_REQURIED'),
    ('DIR_CUSTOM_FIELDS', 'string', 'NAME DEFAULT_VALUE DOC_CODE CB_ITEMS'),
    ('TABLES_TABLE', 'bigint', 'ID'),
    ('TABLES_TABLE', 'string', 'DBTABLE TABLE_NAME NAME_CATEG_DOCS NAME_LOG_OBJ SQL_GET_LOG_OBJ'),
    ('DEPOSIT_TYPES', 'bigint', 'ID'),
    ('DEPOSIT_TYPES', 'string', 'CODE')
) AS dictionaries (source_table, kind, json_keys)
