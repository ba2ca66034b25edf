WITH centers AS (
    SELECT resource_id, cost_date, last(cost_center ORDER BY usage_ts, cost_center) AS center
    FROM {{charges}}
    WHERE cost_center IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(charge.cost_center, earlier.center, later.center) AS cost_center, year, month,
       coalesce(sum(amount) FILTER (charge.cost_center IS NOT NULL), 0) AS tagged_cost,
       coalesce(sum(amount) FILTER (charge.cost_center IS NULL), 0) AS untagged_cost,
       sum(amount) AS total_cost_usd
FROM {{charges}} AS charge
ASOF LEFT JOIN centers AS earlier
    ON charge.resource_id = earlier.resource_id AND charge.cost_date >= earlier.cost_date
ASOF LEFT JOIN centers AS later
    ON charge.resource_id = later.resource_id AND charge.cost_date < later.cost_date
GROUP BY 1, 2, 3
