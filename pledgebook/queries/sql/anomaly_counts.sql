-- uses: contract_anomalies
SELECT anomaly, count(contract_id) AS contracts
FROM unnest([
    'empty_due', 'empty_issue', 'nonpositive_term', 'past_due', 'negative_cycle_day',
    'renewal_no_predecessor'
]) AS kinds (anomaly)
LEFT JOIN contract_anomalies USING (anomaly)
GROUP BY anomaly
