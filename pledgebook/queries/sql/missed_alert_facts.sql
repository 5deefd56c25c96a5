-- uses: alert_catch_up, pricing_history_backfill, renewal_detect
SELECT a.contract_id, alert_date, message_kind, recipients, contract_num, vehicle_make,
    vehicle_model,
    if(message_kind <= 2, alert_date - coalesce(renewed_date, contract_date), NULL) AS cycle_day,
    realization_price, floor_price,
    CASE WHEN message_kind = 6 AND realization_price IS NOT NULL THEN
        greatest(round(realization_price * 0.95, 2), floor_price)
    END AS advised_price
FROM alert_catch_up a
JOIN alert_schedule USING (offset_days, event_type)
JOIN contracts USING (contract_id)
JOIN canonical_vehicles USING (contract_id)
JOIN renewal_detect USING (contract_id)
LEFT JOIN pricing_history_backfill p ON p.contract_id = a.contract_id AND calc_date = alert_date
WHERE event_type <> 'STATUS_CHANGE'
