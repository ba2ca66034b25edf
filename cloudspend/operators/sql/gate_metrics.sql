WITH verdicts AS (
    SELECT ou,
           unnest(['valid_amount', 'valid_account', 'valid_period']) AS rule_name,
           unnest([coalesce(amount >= 0, false), account_id IS NOT NULL,
                   time_period_start IS NOT NULL]) AS passed
    FROM {{dedup_cost_key}}
)
SELECT ou, rule_name,
       count(*) FILTER (passed) AS passed_rows,
       count(*) FILTER (NOT passed) AS failed_rows,
       failed_rows / count(*) AS failed_share
FROM verdicts
GROUP BY ou, rule_name
