-- uses: entered_factors
SELECT request_id,
    CASE
        WHEN actor_role IS DISTINCT FROM 'assessor' THEN 'forbidden'
        WHEN contract_id IS NULL OR trim(coalesce(form.make, ''), ' ') = ''
            OR trim(coalesce(form.model, ''), ' ') = '' THEN 'incomplete'
        WHEN vin IS NULL AND (plate IS NULL OR trim(coalesce(form.no_vin_reason, ''), ' ') = '')
            THEN 'no_identity'
        WHEN coalesce(len(form.photo_types), 0) NOT BETWEEN 4 AND 12
            OR len([p FOR p IN form.photo_types IF p IN ('inspection', 'parking', 'listing')])
                < len(form.photo_types) THEN 'bad_photos'
        WHEN liquidity_class = 'red' THEN 'red_class'
        WHEN request_id IN (
            SELECT request_id FROM entered_factors WHERE factor_id = 'not_running' AND entered = '1'
        ) THEN 'not_running'
        ELSE 'accepted'
    END AS verdict,
    in_catalog, liquidity_class
FROM inspection_forms
