SELECT * FROM raw_subjects
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
