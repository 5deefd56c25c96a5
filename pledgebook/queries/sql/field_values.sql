SELECT *, coalesce(replace(field_value, ' ', '') <> '', false) AS is_filled
FROM raw_custom_fields_values
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
