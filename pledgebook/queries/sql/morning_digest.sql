-- uses: registry_aggregates
WITH age AS (
    SELECT epoch_us(TIMESTAMPTZ '2025-06-20 03:05:00+00') - epoch_us(max(loaded_at)) AS micros
    FROM raw_contracts
)
SELECT 'status' AS section, status AS item, loans AS amount
FROM registry_aggregates WHERE status <> 'total'
UNION ALL SELECT 'freshness', 'age_minutes', floor(micros / 60e6)::BIGINT FROM age
UNION ALL SELECT 'freshness', 'stale', (micros > 26 * 3600e6)::BIGINT FROM age
UNION ALL
SELECT 'events', event_type, count(DISTINCT event_id)
FROM loan_events WHERE timezone('UTC', event_ts)::DATE = '2025-06-19' GROUP BY event_type
UNION ALL
SELECT 'catalog', 'synthetic_rows', count(*)
FROM vehicle_catalog WHERE price_source = 'synthetic' HAVING count(*) > 0
