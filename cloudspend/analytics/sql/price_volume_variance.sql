WITH monthly AS (
    SELECT ou, service, usage_type, year, month, sum(amount) AS cost, sum(quantity) AS quantity
    FROM {{charges}}
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT this.ou, this.service, this.usage_type, this.year, this.month, this.cost,
       prior.cost AS previous_cost, this.quantity, this.cost / this.quantity AS unit_price,
       this.quantity / prior.quantity AS volume_factor,
       unit_price / (nullif(prior.cost, 0) / prior.quantity) AS price_factor
FROM monthly AS this JOIN monthly AS prior
  ON this.ou = prior.ou
 AND this.service IS NOT DISTINCT FROM prior.service
 AND this.usage_type IS NOT DISTINCT FROM prior.usage_type
 AND this.year * 12 + this.month = prior.year * 12 + prior.month + 1
