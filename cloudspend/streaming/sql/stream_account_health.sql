WITH fetches AS (
    SELECT account_id, fetched_at, bool_and(good) AS worked FROM {{judged_pages}} GROUP BY ALL
), judged AS (
    SELECT *, bool_or(worked) OVER (PARTITION BY account_id ORDER BY fetched_at DESC) AS recovered
    FROM fetches
)
SELECT account_id, count(*) AS fetch_count, count(*) FILTER (NOT worked) AS failed_fetches,
       max(fetched_at) AS last_fetch_at, max(fetched_at) FILTER (worked) AS last_success_at,
       count(*) FILTER (NOT recovered) AS failure_streak
FROM judged
GROUP BY ALL
