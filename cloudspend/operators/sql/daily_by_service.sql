SELECT ou, account_id, linked_account, time_period_start, service, year, month,
       sum(amount) AS total_cost_usd, count(DISTINCT usage_type) AS usage_type_count
FROM {{silver_records}}
GROUP BY ALL
ORDER BY time_period_start, ou, account_id, service NULLS FIRST, linked_account NULLS FIRST
