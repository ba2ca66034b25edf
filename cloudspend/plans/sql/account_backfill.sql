WITH added AS (
    SELECT * EXCLUDE (start_day)
    FROM {{page_days}} ANTI JOIN cost_records USING (ou, account_id)
    WHERE start_day IS NULL OR (start_day >= DATE '2024-01-01' AND start_day < DATE '2024-04-15')
), extended AS (
    SELECT *, false AS backfilled FROM {{silver_records}}
    UNION ALL
    SELECT *, true
    FROM (WITH cost_records AS (SELECT * FROM added) SELECT * FROM {{silver_records}})
)
SELECT ou, account_id, year, month, count(*) AS row_count, sum(amount) AS total_cost_usd, backfilled
FROM extended
GROUP BY ALL
