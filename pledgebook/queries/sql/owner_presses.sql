SELECT DISTINCT offer_id, request_id AS press_id, decision, actor AS decided_by,
    received_at AS decided_at,
    (
        SELECT min(e.received_at) FROM app_requests e
        WHERE e.kind = 'edit' AND e.edit_ok AND e.press_id = p.request_id
    ) AS confirmed_at
FROM app_requests p
WHERE kind = 'press' AND actor_role = 'owner' AND decision IN ('accepted', 'rejected')
    AND offer_id IS NOT NULL
