SELECT *,
    regexp_replace(lower(trim(make, ' ')), ' +', ' ', 'g') AS vehicle_make,
    regexp_replace(lower(trim(model, ' ')), ' +', ' ', 'g') AS vehicle_model
FROM vehicle_catalog
QUALIFY row_number() OVER (PARTITION BY vehicle_make, vehicle_model ORDER BY entry_no DESC) = 1
