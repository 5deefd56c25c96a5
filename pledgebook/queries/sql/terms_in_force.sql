-- uses: terms
SELECT * EXCLUDE (loaded_at, source_blob) FROM terms
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY id_term DESC) = 1
