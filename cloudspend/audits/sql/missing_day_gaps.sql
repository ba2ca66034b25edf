WITH present AS (
    SELECT DISTINCT ou, account_id, time_period_start AS day
    FROM {{silver_records}} SEMI JOIN {{account_registry}} USING (ou, account_id)
), expected AS (
    SELECT ou, account_id, unnest(range(min(day), DATE '2024-04-11', INTERVAL 1 DAY))::DATE AS day
    FROM present
    GROUP BY ou, account_id
), missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY ou, account_id ORDER BY day))::INT AS run
    FROM expected ANTI JOIN present USING (ou, account_id, day)
)
SELECT ou, account_id, min(day) AS gap_start, max(day) + 1 AS gap_end, count(*)::INT AS missing_days
FROM missing
GROUP BY ou, account_id, run
