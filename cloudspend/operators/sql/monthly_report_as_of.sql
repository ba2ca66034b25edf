WITH seen AS (
    SELECT *, unnest(['2023-12-01', '2024-01-01', '2024-02-01', '2024-03-01', '2024-04-01'])::DATE
                  AS as_of_date
    FROM {{ranked_records}}
), newest AS (
    SELECT * FROM seen
    WHERE epoch_us(ingested_at) < epoch_us(as_of_date::TIMESTAMP)
    QUALIFY place = min(place) OVER (PARTITION BY key_no, as_of_date)
)
SELECT as_of_date, ou, year, month, sum(amount) AS total_cost_usd,
       count(DISTINCT account_id) AS account_count, count(DISTINCT service) AS service_count
FROM newest
WHERE amount >= 0 AND account_id IS NOT NULL AND time_period_start IS NOT NULL
GROUP BY ALL
