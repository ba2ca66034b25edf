SELECT * EXCLUDE (start_day, end_day)
FROM {{raw_days}}
WHERE start_day IS NULL OR (start_day >= DATE '2024-04-01' AND start_day < DATE '2024-04-15')
