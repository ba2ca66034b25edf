SELECT ou, year, month, sum(amount) AS total_cost_usd,
       count(DISTINCT account_id) AS account_count, count(DISTINCT service) AS service_count
FROM {{silver_records}}
GROUP BY ALL
ORDER BY year, month, ou
