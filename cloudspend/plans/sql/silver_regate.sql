SELECT ou, account_id, year, month, count(*) AS row_count, sum(amount) AS total_cost_usd,
       max(ingested_at) AS last_ingested_at
FROM {{dedup_cost_key}}
WHERE amount IS NOT NULL AND account_id IS NOT NULL AND time_period_start IS NOT NULL
GROUP BY ALL
