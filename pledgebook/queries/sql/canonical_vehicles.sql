-- uses: contracts, vehicle_attributes, catalog_names
WITH pledges AS (
    SELECT contract_id, subject_id, vin, plate, contract_date,
        regexp_replace(lower(model_text), ' +', ' ', 'g') AS text
    FROM contracts LEFT JOIN vehicle_attributes USING (contract_id)
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY subject_id) = 1
)
SELECT contract_id, subject_id,
    coalesce(vin, 'VEH-' || strftime(contract_date, '%Y%m%d') || '-' || plate) AS vehicle_id,
    vin, plate, vehicle_make,
    if(text <> vehicle_make, substr(text, length(vehicle_make) + 2), NULL) AS vehicle_model,
    CASE WHEN text IS NULL THEN 'empty' WHEN vehicle_make IS NULL THEN 'unparsed' ELSE 'parsed' END
        AS parse_class
FROM pledges
LEFT JOIN (SELECT DISTINCT vehicle_make FROM catalog_names)
    ON text = vehicle_make OR starts_with(text, vehicle_make || ' ')
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY length(vehicle_make) DESC) = 1
