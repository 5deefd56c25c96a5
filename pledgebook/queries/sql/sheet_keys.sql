-- uses: catalog_sheet_import
SELECT *, lower(make) AS make_key, lower(model) AS model_key
FROM catalog_sheet_import
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY make_key, model_key ORDER BY line_id DESC) = 1
