WITH cost_records AS (
    SELECT * EXCLUDE (start_day) FROM {{page_days}}
    WHERE start_day IS NULL OR (start_day >= DATE '2024-01-01' AND start_day < DATE '2024-04-15')
)
SELECT * FROM {{monthly_by_ou}}
