SELECT table_name, column_name,
    CASE
        WHEN data_type LIKE 'DECIMAL%' THEN 'decimal'
        WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
        WHEN data_type = 'VARCHAR' THEN 'string'
        ELSE lower(data_type)
    END AS kind
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_')
