WITH loads AS (
    SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS previous_loaded_at
    FROM (SELECT DISTINCT loaded_at FROM raw_contracts)
    QUALIFY previous_loaded_at IS NOT NULL
),
copies AS (
    SELECT DISTINCT contract_id, loaded_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (loaded_at, source_blob)))) AS content
    FROM raw_contracts
),
pairs AS (
    FROM (SELECT l.*, contract_id, content AS later FROM loads l JOIN copies USING (loaded_at))
    FULL JOIN (
        SELECT l.*, contract_id, content AS earlier
        FROM loads l JOIN copies c ON c.loaded_at = l.previous_loaded_at
    ) USING (contract_id, loaded_at, previous_loaded_at)
)
SELECT contract_id, loaded_at, previous_loaded_at,
    CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_kind,
    CASE WHEN change_kind = 'updated' THEN array_to_string(
        [k FOR k IN json_keys(later) IF (later ->> k) IS DISTINCT FROM (earlier ->> k)], ','
    ) END AS changed_columns
FROM pairs
WHERE later IS DISTINCT FROM earlier
