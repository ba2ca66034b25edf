WITH RECURSIVE silver AS {{silver_records}},
reached AS (
    SELECT DISTINCT ou, ou AS above FROM silver
    UNION
    SELECT reached.ou, parent_ou
    FROM reached JOIN org_units ON above = org_units.ou
    WHERE parent_ou IS NOT NULL
)
SELECT above AS ou, year, month,
       coalesce(sum(amount) FILTER (above = silver.ou), 0) AS own_cost,
       sum(amount) AS subtree_cost, count(DISTINCT account_id) AS account_count
FROM silver JOIN reached ON silver.ou = reached.ou
GROUP BY above, year, month
