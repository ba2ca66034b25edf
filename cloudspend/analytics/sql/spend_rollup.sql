SELECT year, month,
       CASE grouping(ou, account_id, service)
            WHEN 0 THEN 'service' WHEN 1 THEN 'account' WHEN 3 THEN 'ou' ELSE 'total' END AS level,
       ou, account_id, service, sum(amount) AS total_cost_usd,
       count(DISTINCT linked_account) AS linked_account_count,
       count(DISTINCT usage_type) AS usage_type_count
FROM {{silver_records}}
GROUP BY year, month, ROLLUP (ou, account_id, service)
