WITH pairs AS (
    SELECT *, unnest(['service', 'region', 'usage_type', 'linked_account']) AS dimension,
           unnest([service, region, usage_type, linked_account]) AS dimension_value
    FROM {{silver_records}}
)
SELECT dimension, dimension_value, min(time_period_start) AS first_day,
       max(time_period_start) AS last_day, count(DISTINCT account_id) AS account_count,
       sum(amount) AS total_cost_usd
FROM pairs
GROUP BY ALL
