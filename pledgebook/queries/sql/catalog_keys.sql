SELECT *, lower(trim(make, ' ')) AS make_key, lower(trim(model, ' ')) AS model_key
FROM vehicle_catalog
QUALIFY row_number() OVER (PARTITION BY make_key, model_key ORDER BY entry_no DESC) = 1
