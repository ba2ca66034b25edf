WITH spent AS (
    SELECT linked_account, commitment_id, cost_date, amount::DECIMAL(30, 10) AS cost
    FROM {{charges}}
    WHERE cost_date >= DATE '2024-02-01' AND cost_date < DATE '2024-04-15'
), active AS (
    SELECT commitment_id, account_id, greatest(daily_amount, 0)::DECIMAL(30, 10) AS price,
           unnest(range(greatest(start_date, DATE '2024-02-01'), least(end_date, DATE '2024-04-15'),
                        INTERVAL 1 DAY))::DATE AS cost_date
    FROM commitments
), terms AS (
    SELECT commitment_id, cost_date, account_id, price, coalesce(sum(cost), 0) AS demand,
           least(demand, price)::DOUBLE / nullif(demand, 0)::DOUBLE AS share
    FROM active LEFT JOIN spent USING (commitment_id, cost_date)
    GROUP BY commitment_id, cost_date, account_id, price
), parts AS (
    SELECT linked_account, cost_date, cost * (1 - coalesce(share, 0)) AS on_demand,
           cost * coalesce(share, 0) AS committed, 0::DOUBLE AS unused
    FROM spent LEFT JOIN terms USING (commitment_id, cost_date)
    UNION ALL
    SELECT account_id, cost_date, 0, 0, greatest(price - demand, 0) FROM terms
)
SELECT linked_account, year(cost_date)::INT AS year, month(cost_date)::INT AS month,
       sum(on_demand) AS on_demand_cost, sum(committed) AS committed_cost,
       sum(unused) AS unused_cost, sum(on_demand + committed + unused) AS effective_cost
FROM parts
GROUP BY ALL
