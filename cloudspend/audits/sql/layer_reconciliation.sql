WITH fates AS (
    SELECT ou, year, month, amount::DECIMAL(30, 10) AS money,
           CASE WHEN place > 1 THEN 'superseded'
                WHEN amount >= 0 AND account_id IS NOT NULL AND year IS NOT NULL THEN 'silver'
                ELSE 'rejected' END AS fate
    FROM {{ranked_records}}
)
SELECT ou, year, month, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'silver') AS silver_rows,
       coalesce(sum(money) FILTER (fate = 'superseded'), 0)::DOUBLE AS superseded_amount,
       coalesce(sum(money) FILTER (fate = 'rejected'), 0)::DOUBLE AS rejected_amount,
       coalesce(sum(money) FILTER (fate = 'silver'), 0)::DOUBLE AS silver_amount
FROM fates
GROUP BY ALL
