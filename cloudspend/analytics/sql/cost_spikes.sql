WITH daily AS (
    SELECT ou, account_id, service, time_period_start AS cost_date,
           sum(amount::DECIMAL(30, 10))::DECIMAL(32, 11) AS cost
    FROM {{silver_records}}
    GROUP BY ALL
), judged AS (
    SELECT *, median(cost) OVER recent AS typical, count(*) OVER recent AS days
    FROM daily
    WINDOW recent AS (
        PARTITION BY ou, account_id, service ORDER BY cost_date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT ou, account_id, service, cost_date, cost::DOUBLE AS daily_cost, typical::DOUBLE AS baseline,
       days::INT AS history_days
FROM judged
WHERE days >= 7 AND cost > 3 * typical AND cost - typical >= 10
