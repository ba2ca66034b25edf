WITH buyers AS (
    SELECT linked_account, region, service,
           regexp_replace(usage_type, '^[A-Z]{2,4}[0-9]-', '') AS product, unit, year, month,
           sum(amount::DECIMAL(30, 10)) AS cost, sum(quantity::DECIMAL(30, 10)) AS used
    FROM {{charges}}
    WHERE quantity > 0 AND linked_account IS NOT NULL AND usage_type IS NOT NULL
    GROUP BY ALL
), priced AS (
    SELECT *, count(*) OVER offer - 1 AS peer_count,
           cost::DOUBLE / nullif(used, 0)::DOUBLE AS unit_price,
           (sum(cost) OVER offer - cost)::DOUBLE
               / nullif(sum(used) OVER offer - used, 0)::DOUBLE AS peer_price
    FROM buyers
    WINDOW offer AS (PARTITION BY service, product, unit, year, month)
)
SELECT * EXCLUDE (cost, used), (unit_price - peer_price) * used::DOUBLE AS premium
FROM priced
WHERE unit_price > 1.25 * peer_price
