WITH daily AS (
    SELECT ou, account_id, time_period_start AS cost_date, sum(amount) AS daily_cost
    FROM {{silver_records}}
    GROUP BY ALL
), running AS (
    SELECT *,
           sum(daily_cost) OVER (
               PARTITION BY ou, account_id, last_day(cost_date) ORDER BY cost_date
           ) AS month_to_date,
           sum(daily_cost) OVER (
               PARTITION BY ou, account_id ORDER BY cost_date
               RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7 AS average_7d
    FROM daily
)
SELECT *, month_to_date + average_7d * (last_day(cost_date) - cost_date) AS projected_month
FROM running
