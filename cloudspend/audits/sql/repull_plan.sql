WITH known AS (
    SELECT ou, account_id, time_period_start AS day, count_if(estimated = 'False') AS finals
    FROM {{silver_records}}
    GROUP BY ALL
), expected AS (
    SELECT ou, account_id, role_arn,
           unnest(range(greatest(min(day), DATE '2023-05-01'), DATE '2024-04-11',
                        INTERVAL 1 DAY))::DATE AS day
    FROM {{account_registry}} LEFT JOIN known USING (ou, account_id)
    GROUP BY ou, account_id, role_arn
), wanted AS (
    SELECT account_id, day, min(role_arn) AS role_arn, bool_or(known.ou IS NULL) AS missing
    FROM expected LEFT JOIN known USING (ou, account_id, day)
    WHERE known.ou IS NULL OR (coalesce(finals, 0) = 0 AND day < DATE '2024-04-01')
    GROUP BY ALL
), marked AS (
    SELECT *,
           coalesce(day - lag(day) OVER (PARTITION BY account_id ORDER BY day) > 4, true) AS opens
    FROM wanted
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY day) AS fetch_no FROM marked
)
SELECT account_id, min(role_arn) AS role_arn, min(day) AS pull_start, max(day) + 1 AS pull_end,
       count(*) FILTER (missing) AS missing_days, count(*) FILTER (NOT missing) AS unsettled_days
FROM numbered
GROUP BY account_id, fetch_no
