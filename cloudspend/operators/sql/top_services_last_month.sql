SELECT service, sum(amount) AS total_cost_usd
FROM {{silver_records}}
WHERE year = 2024 AND month = 3
GROUP BY ALL
ORDER BY total_cost_usd DESC, service
