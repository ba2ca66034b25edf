WITH rated AS (
    SELECT *,
           if(unit = 'USD', 1, (
               SELECT first(usd_per_unit ORDER BY day DESC, published_at DESC, usd_per_unit DESC)
               FROM exchange_rates
               WHERE exchange_rates.unit = costs.unit AND usd_per_unit > 0
                 AND day <= time_period_start
           )) AS rate
    FROM {{silver_records}} AS costs
)
SELECT ou, year, month, coalesce(sum(amount * rate), 0) AS total_cost_usd,
       count(*) FILTER (rate IS NULL) AS unconverted_rows,
       coalesce(sum(amount) FILTER (rate IS NULL), 0) AS unconverted_amount,
       sum(amount) AS reported_cost,
       count(DISTINCT account_id) AS account_count, count(DISTINCT service) AS service_count
FROM rated
GROUP BY ALL
