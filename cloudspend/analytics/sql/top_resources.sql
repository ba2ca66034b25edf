WITH resources AS (
    SELECT ou, year, month, resource_id, sum(amount::DECIMAL(30, 10)) AS cost,
           count(DISTINCT cost_date) AS active_days
    FROM {{charges}}
    WHERE resource_id IS NOT NULL
    GROUP BY ALL
)
SELECT ou, year, month,
       (row_number() OVER (PARTITION BY ou, year, month ORDER BY cost DESC, resource_id))::INT
           AS cost_rank,
       resource_id, cost::DOUBLE AS total_cost_usd, active_days
FROM resources
QUALIFY cost_rank <= 10
