SELECT *, year(time_period_start)::INT AS year, month(time_period_start)::INT AS month
FROM {{typed_periods}}
