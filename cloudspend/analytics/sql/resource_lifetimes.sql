WITH days AS (
    SELECT resource_id, cost_date, sum(amount) AS cost,
           cost_date - lag(cost_date) OVER (PARTITION BY resource_id ORDER BY cost_date) - 1 AS idle
    FROM {{charges}}
    WHERE resource_id IS NOT NULL
    GROUP BY resource_id, cost_date
), numbered AS (
    SELECT *, count(*) FILTER (idle >= 7) OVER (PARTITION BY resource_id ORDER BY cost_date) AS life
    FROM days
)
SELECT resource_id, min(cost_date) AS first_day, max(cost_date) AS last_day,
       count(*) AS active_days, sum(cost) AS total_cost_usd
FROM numbered
GROUP BY resource_id, life
