SELECT * FROM {{dedup_cost_key}}
WHERE amount >= 0 AND account_id IS NOT NULL AND time_period_start IS NOT NULL
