WITH charged AS {{charges}},
bills AS (
    SELECT account_id, year, month,
           coalesce(sum(amount) FILTER (cost_center IS NOT NULL), 0) AS all_direct,
           coalesce(sum(amount) FILTER (cost_center IS NULL), 0) AS untagged
    FROM charged
    GROUP BY ALL
), shares AS (
    SELECT account_id, year, month, cost_center, sum(amount) AS direct_cost,
           coalesce(max(untagged) * direct_cost / nullif(max(all_direct), 0), 0) AS allocated_cost
    FROM charged JOIN bills USING (account_id, year, month)
    WHERE cost_center IS NOT NULL
    GROUP BY account_id, year, month, cost_center
    UNION ALL
    SELECT account_id, year, month, NULL, 0, untagged FROM bills
    WHERE all_direct = 0 AND untagged > 0
)
SELECT *, direct_cost + allocated_cost AS total_cost_usd FROM shares
