-- uses: portfolio_mart, states
WITH counts AS (
    SELECT (SELECT coalesce(sum(finished), 0) FROM portfolio_mart)::BIGINT AS mart_finished,
        (SELECT coalesce(sum(unredeemed), 0) FROM portfolio_mart)::BIGINT AS mart_unredeemed,
        count(*) FILTER (code IN ('CLOSED', 'SALED', 'ONSALE')) AS direct_finished,
        count(*) FILTER (code IN ('SALED', 'ONSALE')) AS direct_unredeemed
    FROM contracts JOIN states ON state_id = contract_state
)
SELECT mart_finished, mart_unredeemed, mart_unredeemed / nullif(mart_finished, 0) AS mart_share,
    direct_finished, direct_unredeemed,
    direct_unredeemed / nullif(direct_finished, 0) AS direct_share,
    mart_finished = direct_finished AND mart_unredeemed = direct_unredeemed AS agrees
FROM counts
