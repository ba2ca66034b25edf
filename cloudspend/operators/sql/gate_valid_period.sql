SELECT * FROM {{dedup_cost_key}} WHERE time_period_start IS NOT NULL
