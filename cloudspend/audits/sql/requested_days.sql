WITH asked AS (
    SELECT account_id, fetched_at,
           unnest(range(window_start, window_end, INTERVAL 1 DAY))::DATE AS day
    FROM fetch_windows
), days AS (
    SELECT account_id, day, bool_or(outcome = 'complete') IS TRUE AS answered
    FROM asked LEFT JOIN {{cost_page_scan}} USING (account_id, fetched_at)
    GROUP BY ALL
), sent AS (
    SELECT DISTINCT account_id AS sender, time_period_start FROM {{decoded_groups}}
), judged AS (
    SELECT *, sender IS NOT NULL AS has_costs, sender IS NULL AND NOT answered AS unanswered
    FROM days LEFT JOIN sent ON sender = account_id AND time_period_start = day::VARCHAR
)
SELECT account_id, count(*) FILTER (has_costs) AS days_with_costs,
       count(*) FILTER (answered AND NOT has_costs) AS days_without_costs,
       count(*) FILTER (unanswered) AS unanswered_days,
       min(day) FILTER (unanswered) AS first_unanswered_day
FROM judged
GROUP BY ALL
