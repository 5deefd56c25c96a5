-- uses: field_values, catalog_names
-- DuckDB measures distance in bytes, so each pair is first spelled with one byte per character.
WITH names AS (
    SELECT DISTINCT trim(vehicle_make || ' ' || vehicle_model, ' ') AS name FROM catalog_names
),
misses AS (
    SELECT regexp_replace(lower(trim(field_value, ' ')), ' +', ' ', 'g') AS model_text,
        count(*) AS value_rows
    FROM field_values
    WHERE id_field = 10 AND is_filled AND model_text NOT IN (FROM names)
    GROUP BY model_text
),
pairs AS (
    SELECT model_text, name,
        array_to_string(list_distinct(string_split(model_text || name, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(33, 127)], '') AS bytes,
        levenshtein(translate(model_text, letters, bytes), translate(name, letters, bytes)) AS edits
    FROM misses JOIN names ON abs(length(model_text) - length(name)) <= 2
)
SELECT model_text, value_rows, name AS suggestion, edits AS distance
FROM misses LEFT JOIN (FROM pairs WHERE edits <= 2) USING (model_text)
QUALIFY row_number() OVER (PARTITION BY model_text ORDER BY edits, name) = 1
