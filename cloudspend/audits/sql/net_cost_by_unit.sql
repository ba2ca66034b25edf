SELECT ou, year, month, unit,
       coalesce(sum(money) FILTER (amount >= 0), 0)::DOUBLE AS gross_cost,
       coalesce(sum(money) FILTER (amount < 0), 0)::DOUBLE AS credits,
       sum(money)::DOUBLE AS net_cost,
       coalesce(sum(money) FILTER (amount >= 0 AND estimated = 'True'), 0)::DOUBLE AS estimated_cost
FROM (SELECT *, amount::DECIMAL(30, 10) AS money FROM {{dedup_cost_key}})
WHERE account_id IS NOT NULL AND time_period_start IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
