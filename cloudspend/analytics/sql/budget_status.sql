WITH spend AS (
    SELECT ou, year, month, sum(amount::DECIMAL(30, 10)) AS spent,
           sum(amount::DECIMAL(30, 10)) FILTER (time_period_start >= DATE '2024-04-04') AS last_week
    FROM {{silver_records}}
    WHERE time_period_start < DATE '2024-04-11'
    GROUP BY ALL
), grants AS (
    SELECT ou, year, month, sum(amount::DECIMAL(30, 10)) AS granted
    FROM (SELECT DISTINCT * FROM budgets)
    WHERE (year, month) <= (2024, 4)
    GROUP BY ALL
), positions AS (
    SELECT ou, year, month, granted, coalesce(spent, 0) AS so_far,
           7 * so_far + 20 * coalesce(last_week, 0) AS sevenfold
    FROM spend FULL JOIN grants USING (ou, year, month)
)
SELECT ou, year, month, granted::DOUBLE AS budget, so_far::DOUBLE AS month_to_date,
       (granted - so_far)::DOUBLE AS remaining, sevenfold / 7 AS projected_month,
       CASE WHEN granted IS NULL THEN 'no_budget' WHEN so_far > granted THEN 'over'
            WHEN sevenfold > 7 * granted THEN 'at_risk' ELSE 'within' END AS status
FROM positions
