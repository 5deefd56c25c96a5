-- uses: canonical_vehicles
WITH seen AS (
    SELECT contract_id, assessment_id, vehicle_year,
        nullif(upper(regexp_replace(vin, '[ \t-]', '', 'g')), '') AS inspected_vin,
        regexp_replace(lower(trim(make, ' ')), ' +', ' ', 'g') AS inspected_make
    FROM assessments
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY created_at DESC, assessment_id DESC
    ) = 1
)
SELECT contract_id, assessment_id, vehicle_year, vin, inspected_vin, vehicle_make, inspected_make,
    CASE
        WHEN vin <> inspected_vin THEN 'other_vin'
        WHEN vehicle_make <> inspected_make THEN 'other_make'
        WHEN vin IS NULL AND inspected_vin IS NOT NULL THEN 'vin_found'
        ELSE 'no_conflict'
    END AS verdict
FROM canonical_vehicles JOIN seen USING (contract_id)
