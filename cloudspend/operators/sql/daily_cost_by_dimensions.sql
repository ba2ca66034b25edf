SELECT ou, account_id, cost_date AS time_period_start, cost_date + 1 AS time_period_end, service,
       region, usage_type, linked_account, unit,
       sum(amount::DECIMAL(30, 10))::DOUBLE AS amount, count(*) AS line_count
FROM {{single_lines}}
GROUP BY ALL
