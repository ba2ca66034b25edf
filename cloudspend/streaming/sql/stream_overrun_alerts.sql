WITH bills AS (
    SELECT linked_account, year * 12 + month + 1 AS month_no, sum(amount::DECIMAL(30, 10)) AS billed
    FROM {{single_charges}}
    GROUP BY ALL
), running AS (
    SELECT linked_account, year, month, year * 12 + month AS month_no, delivered_at,
           sum(amount::DECIMAL(30, 10)) OVER (
               PARTITION BY linked_account, year, month ORDER BY delivered_at) AS so_far
    FROM {{charges}}
)
SELECT linked_account, year, month, billed::DOUBLE AS previous_cost, min(delivered_at) AS alert_at,
       min(so_far)::DOUBLE AS cost_at_alert
FROM running JOIN bills USING (linked_account, month_no)
WHERE so_far > billed
GROUP BY ALL
