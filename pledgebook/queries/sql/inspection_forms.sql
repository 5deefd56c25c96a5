-- uses: catalog_keys
SELECT r.*, entry_no IS NOT NULL AS in_catalog, liquidity_class, ltv_max, buyout_price,
    nullif(upper(regexp_replace(form.vin, '[ \t-]', '', 'g')), '') AS vin,
    nullif(upper(regexp_replace(form.plate, '[ \t-]', '', 'g')), '') AS plate
FROM (SELECT DISTINCT * FROM app_requests WHERE kind = 'assess') r
LEFT JOIN catalog_keys
    ON make_key = lower(trim(form.make, ' ')) AND model_key = lower(trim(form.model, ' '))
