SELECT day::INT AS offset_days, 'ALERT_SENT' AS event_type, 1 AS message_kind,
    'manager' AS recipients
FROM generate_series(-6, 1) AS days (day)
UNION ALL
VALUES
    (-6, 'STATUS_CHANGE', 1, 'manager'),
    (2, 'STATUS_CHANGE', 2, 'manager,owner'),
    (2, 'ALERT_SENT', 2, 'manager,owner'),
    (16, 'PRE_MARKETING_START', 3, 'assessor,owner'),
    (32, 'REALIZATION_START', 4, 'assessor,owner'),
    (39, 'ALERT_SENT', 5, 'assessor,owner'),
    (46, 'ALERT_SENT', 6, 'owner'),
    (62, 'ALERT_SENT', 7, 'owner')
