-- uses: contracts, terms
SELECT *, count(*) AS row_count
FROM (
    SELECT 'acc_pay_scheme' AS profile, acc_pay_scheme AS value_1, NULL::VARCHAR AS value_2
    FROM terms
    UNION ALL SELECT 'is_pay_perc_on_future', is_pay_perc_on_future, NULL FROM terms
    UNION ALL SELECT 'start_moment', start_moment, NULL FROM terms
    UNION ALL SELECT 'id_op', id_op, NULL FROM terms
    UNION ALL SELECT 'is_privilege_in_exceed_days', is_privilege_in_exceed_days, NULL FROM terms
    UNION ALL SELECT 'exceed', exceed_days, exceed_months FROM terms
    UNION ALL SELECT 'exchange_flags', use_exchange, use_exchange_if_increase FROM terms
    UNION ALL SELECT 'exchange_rate', exchange_rate, NULL FROM contracts
)
GROUP BY ALL
