-- uses: landing_quarantine
SELECT l.*,
    q.reason IS NOT NULL AS is_rejected,
    CASE WHEN q.reason IS NULL THEN object END AS loaded,
    (loaded ->> CASE source_table
        WHEN 'CONTRACTS' THEN 'CONTRACT_ID'
        WHEN 'CONTRACTS_TERMS' THEN 'ID_TERM'
        WHEN 'OPERATIONS' THEN 'OP_ID'
        WHEN 'CONTRACT_STATES' THEN 'STATE_ID'
        ELSE 'ID'
    END)::BIGINT AS row_id
FROM export_lines l LEFT JOIN landing_quarantine q USING (line_id)
