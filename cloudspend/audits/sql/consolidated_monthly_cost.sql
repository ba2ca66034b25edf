SELECT linked_account, year, month, sum(amount) AS total_cost_usd, count(*) AS charge_count,
       count(DISTINCT service) AS service_count
FROM {{single_charges}}
GROUP BY ALL
