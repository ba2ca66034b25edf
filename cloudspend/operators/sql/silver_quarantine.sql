SELECT *,
       concat_ws(',',
                 CASE WHEN amount IS NULL OR amount < 0 THEN 'valid_amount' END,
                 CASE WHEN account_id IS NULL THEN 'valid_account' END,
                 CASE WHEN time_period_start IS NULL THEN 'valid_period' END) AS failed_rules
FROM {{dedup_cost_key}}
WHERE failed_rules <> ''
