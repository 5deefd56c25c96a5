-- uses: floors, standing_offers
WITH judged AS (
    SELECT *, offer_amount < floor_price AS is_below,
        decision = 'accepted' AND row_number() OVER (
            PARTITION BY contract_id, decision ORDER BY offer_amount DESC, offer_date
        ) = 1 AS is_sale,
        max(offer_amount) OVER (
            PARTITION BY contract_id ORDER BY offer_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS best_before
    FROM standing_offers
    JOIN contracts USING (contract_id)
    JOIN floors USING (contract_id)
    JOIN catalog_match USING (contract_id)
    WHERE offer_date IS NOT NULL AND offer_amount IS NOT NULL
)
SELECT date_trunc('month', offer_date)::DATE AS offer_month, liquidity_class,
    count(*) AS offer_count,
    count(*) FILTER (is_below) AS below_floor,
    count(*) FILTER (is_below AND decision = 'rejected') AS below_rejected,
    count(*) FILTER (is_sale) AS sales,
    count(*) FILTER (is_sale AND is_below) AS losses_taken,
    sum(if(is_sale AND is_below, principal - offer_amount, 0)) AS principal_lost,
    sum(if(is_sale AND best_before > offer_amount, best_before - offer_amount, 0)) AS forgone
FROM judged
GROUP BY ALL
