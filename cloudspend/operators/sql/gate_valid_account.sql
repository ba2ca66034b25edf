SELECT * FROM {{dedup_cost_key}} WHERE account_id IS NOT NULL
