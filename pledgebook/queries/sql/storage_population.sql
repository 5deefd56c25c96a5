-- uses: open_contracts, terms_in_force
SELECT id_term IS NOT NULL AS has_terms, storage_type, count(*) AS contracts,
    count(nullif(storage_val, 0)) AS with_storage_rate,
    count(nullif(insure_val, 0)) AS with_insurance,
    sum(principal) AS principal
FROM open_contracts LEFT JOIN terms_in_force USING (contract_id)
GROUP BY ALL
