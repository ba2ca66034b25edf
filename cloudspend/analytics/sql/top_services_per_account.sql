WITH services AS (
    SELECT ou, account_id, year, month, service, sum(amount::DECIMAL(30, 10)) AS cost
    FROM {{silver_records}}
    GROUP BY ALL
)
SELECT ou, account_id, year, month,
       (row_number() OVER (bill ORDER BY cost DESC, service NULLS LAST))::INT AS cost_rank,
       service, cost::DOUBLE AS total_cost_usd,
       cost::DOUBLE / nullif(sum(cost) OVER bill, 0)::DOUBLE AS cost_share
FROM services
WINDOW bill AS (PARTITION BY ou, account_id, year, month)
QUALIFY cost_rank <= 5
