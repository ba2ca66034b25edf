SELECT 'daily_by_service' AS report, 'gold' AS quality, count(*) AS row_count,
       coalesce(sum(total_cost_usd), 0) AS total_cost_usd
FROM {{daily_by_service}}
UNION ALL
SELECT 'monthly_by_ou', 'gold', count(*), coalesce(sum(total_cost_usd), 0) FROM {{monthly_by_ou}}
UNION ALL
SELECT 'top_services', 'gold', count(*), coalesce(sum(total_cost_usd), 0) FROM {{top_services}}
