WITH fresh AS (
    SELECT * EXCLUDE (start_day) FROM {{page_days}}
    WHERE start_day >= DATE '2024-03-01' AND start_day < DATE '2024-04-01'
      AND (account_id, ingested_at) IN (
          SELECT (account_id, fetched_at) FROM {{cost_page_scan}} WHERE outcome = 'complete')
), reloaded AS (
    SELECT * FROM {{silver_records}}
    WHERE NOT (year = 2024 AND month = 3
               AND (ou, account_id) IN (SELECT (ou, account_id) FROM fresh))
    UNION ALL
    SELECT * FROM (WITH cost_records AS (SELECT * FROM fresh) SELECT * FROM {{silver_records}})
)
SELECT ou, account_id, year, month, count(*) AS row_count, sum(amount) AS total_cost_usd,
       max(ingested_at) AS last_ingested_at
FROM reloaded
GROUP BY ALL
