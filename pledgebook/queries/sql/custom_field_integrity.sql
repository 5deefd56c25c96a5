-- uses: field_values, subjects
WITH marked AS (
    SELECT id_field, id_obj, is_filled, s.id AS subject_id,
        count(*) FILTER (is_filled) OVER (PARTITION BY id_field, id_obj) AS entries
    FROM field_values v LEFT JOIN subjects s ON s.id = v.id_obj
)
SELECT id_field, count(*) AS value_rows, count(*) FILTER (is_filled) AS filled_rows,
    count(DISTINCT id_obj) FILTER (is_filled) AS filled_objects,
    count(DISTINCT id_obj) FILTER (entries > 1) AS repeated_objects,
    count(*) FILTER (is_filled AND subject_id IS NULL) AS orphan_rows,
    everyone - count(DISTINCT subject_id) FILTER (is_filled) AS subjects_without,
    subjects_without / nullif(everyone, 0) AS missing_share
FROM (SELECT *, (SELECT count(*) FROM subjects) AS everyone FROM marked)
GROUP BY id_field, everyone
