-- Tries every daily cost as the level; between two of them the saving is linear.
WITH daily AS (
    SELECT linked_account, service, cost_date, sum(amount::DECIMAL(30, 10))::DECIMAL(30, 10) AS cost
    FROM {{charges}}
    WHERE cost_date >= DATE '2024-03-14' AND cost_date < DATE '2024-04-13'
      AND commitment_id IS NULL AND linked_account IS NOT NULL AND service IS NOT NULL
    GROUP BY ALL
), tried AS (
    SELECT linked_account, service, cost AS level,
           list(cost) OVER (PARTITION BY linked_account, service) AS costs
    FROM daily
), judged AS (
    SELECT *, list_sum([least(spent, level) FOR spent IN costs])::DECIMAL(30, 10)
                  - 0.72 * 30 * level AS saved
    FROM tried
)
SELECT linked_account, service, list_sum(costs)::DOUBLE AS on_demand_cost,
       level::DOUBLE AS daily_level, saved::DOUBLE AS saving
FROM judged
WHERE saved > 0
QUALIFY row_number() OVER (PARTITION BY linked_account, service ORDER BY saved DESC, level) = 1
