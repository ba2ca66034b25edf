-- What the layers hold for each entry when they are built from cost_records.
WITH judged AS (
    SELECT *, place = 1 AND amount >= 0 AND account_id IS NOT NULL
              AND time_period_start IS NOT NULL AS published
    FROM {{ranked_records}}
)
SELECT ou, account_id, count(*) AS bronze_rows, max(ingested_at) AS last_ingested_at,
       count(*) FILTER (published) AS silver_rows,
       coalesce(sum(amount) FILTER (published), 0) AS total_cost_usd
FROM judged
GROUP BY ALL
