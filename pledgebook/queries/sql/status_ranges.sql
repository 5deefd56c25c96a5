SELECT * FROM (VALUES
    ('active', -99999999, -7, '1_le_-7', ''),
    ('attention', -6, 1, '2_-6..+1', 'manager'),
    ('overdue', 2, 15, '3_+2..+15', 'manager,owner'),
    ('premarketing', 16, 31, '4_+16..+31', 'assessor,owner'),
    ('realization', 32, 99999999, '5_ge_+32', 'assessor,owner')
) AS ranges (status, first_offset, last_offset, bucket, roles)
