WITH states AS (
    SELECT *, true AS is_old FROM {{silver_records}}
    UNION ALL
    SELECT *, false FROM {{silver_upsert}}
)
SELECT ou, account_id, time_period_start, service, region, usage_type, linked_account,
       CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_old) THEN 'delete' ELSE 'insert' END
           AS change_type,
       max(amount) FILTER (is_old) AS old_amount,
       max(amount) FILTER (NOT is_old) AS new_amount,
       max(estimated) FILTER (is_old) AS old_estimated,
       max(estimated) FILTER (NOT is_old) AS new_estimated
FROM states
GROUP BY ALL
HAVING count(*) = count(DISTINCT (amount, unit, estimated))
