-- uses: contracts, standing_offers
WITH links AS (
    SELECT contract_id, trim(url, ' ') AS link, min(added_at) AS first_added
    FROM loan_listings
    WHERE regexp_matches(link, '(?s)^[hH][tT][tT][pP][sS]?://.')
    GROUP BY ALL
),
listed AS (
    SELECT contract_id, list(link ORDER BY first_added, link) AS links,
        timezone('UTC', min(first_added))::DATE AS listed_on
    FROM links
    GROUP BY contract_id
),
first_offers AS (
    SELECT contract_id, min(offer_date) AS offered_on
    FROM standing_offers
    WHERE offer_amount IS NOT NULL
    GROUP BY contract_id
)
SELECT contract_id, coalesce(links, []) AS urls, listed_on,
    offered_on - listed_on AS days_to_first_offer,
    if(contract_state = 2, contract_close - listed_on, NULL) AS days_to_sell,
    coalesce(
        contract_state = 0 AND links IS NULL AND DATE '2025-06-20' - plan_close_date >= 32, false
    ) AS needs_listing
FROM contracts LEFT JOIN listed USING (contract_id) LEFT JOIN first_offers USING (contract_id)
