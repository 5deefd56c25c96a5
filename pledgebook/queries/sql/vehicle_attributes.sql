-- uses: subjects, field_values
WITH entries AS (
    SELECT *, upper(regexp_replace(field_value, '[ \t-]', '', 'g')) AS cleaned
    FROM field_values
    WHERE is_filled AND id_field IN (10, 12, 15)
)
SELECT s.id AS subject_id, id_contract AS contract_id,
    trim(arg_max(field_value, e.id) FILTER (id_field = 10), ' ') AS model_text,
    nullif(arg_max(cleaned, e.id) FILTER (id_field = 12), '') AS vin,
    nullif(arg_max(cleaned, e.id) FILTER (id_field = 15), '') AS plate,
    count(DISTINCT id_field || ':' || field_value) > count(DISTINCT id_field) AS has_conflict
FROM subjects s LEFT JOIN entries e ON e.id_obj = s.id
GROUP BY ALL
