SELECT * FROM {{dedup_cost_key}} WHERE amount >= 0
