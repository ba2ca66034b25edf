SELECT service, sum(amount) AS total_cost_usd
FROM {{silver_records}}
GROUP BY ALL
ORDER BY total_cost_usd DESC, service
