WITH seen AS (
    SELECT *, unnest(['2023-12-05', '2024-01-05', '2024-02-05', '2024-03-05', '2024-04-05'])::DATE
                  AS close_date
    FROM {{ranked_records}}
), newest AS (
    SELECT * FROM seen
    WHERE epoch_us(ingested_at) < epoch_us(close_date::TIMESTAMP) AND account_id IS NOT NULL
      AND time_period_start < date_trunc('month', close_date)
    QUALIFY place = min(place) OVER (PARTITION BY key_no, close_date)
), balances AS (
    SELECT close_date, ou, account_id, service, year, month,
           coalesce(sum(amount::DECIMAL(30, 10)) FILTER (amount >= 0), 0) AS total
    FROM newest
    GROUP BY ALL
)
SELECT * EXCLUDE (total),
       if(datediff('month', make_date(year, month, 1), close_date) = 1, 'close', 'adjustment')
           AS entry_type,
       (total - lag(total, 1, 0) OVER booking)::DOUBLE AS posted_amount, total::DOUBLE AS balance
FROM balances
WINDOW booking AS (PARTITION BY ou, account_id, service, year, month ORDER BY close_date)
QUALIFY posted_amount <> 0
