SELECT cost_center, year, month, sum(amount) AS total_cost_usd,
       count(DISTINCT account_id) AS account_count, count(DISTINCT service) AS service_count
FROM {{charges}}
GROUP BY ALL
