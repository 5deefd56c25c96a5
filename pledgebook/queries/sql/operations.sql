SELECT * FROM raw_operations
QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY loaded_at DESC) = 1
