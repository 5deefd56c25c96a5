-- uses: catalog_match
WITH scoped AS (
    SELECT *, unnest([
        coalesce(strftime(contract_date, '%Y-%m'), 'undated'),
        if(contract_state = 0, 'open', NULL),
        'all'
    ]) AS scope
    FROM contracts JOIN catalog_match USING (contract_id)
)
SELECT scope, count(contract_id) AS loans,
    count(*) FILTER (NOT in_catalog) AS outside_catalog,
    count(*) FILTER (liquidity_class IN ('green', 'yellow', 'red')) AS classified,
    count(*) FILTER (liquidity_class = 'red') AS illiquid,
    sum(principal) FILTER (liquidity_class = 'red') AS illiquid_amount,
    illiquid / nullif(classified, 0) AS illiquid_share,
    10 * illiquid > nullif(classified, 0) AS over_target
FROM scoped FULL JOIN (VALUES ('open'), ('all')) AS always (scope) USING (scope)
WHERE scope IS NOT NULL
GROUP BY scope
