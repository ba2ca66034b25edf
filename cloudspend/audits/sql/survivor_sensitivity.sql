WITH keys AS (
    SELECT ou, year, month, min(billed) AS lowest, max(billed) FILTER (place = 1) AS published,
           max(billed) AS highest
    FROM (SELECT *, greatest(amount, 0) AS billed FROM {{ranked_records}})
    WHERE account_id IS NOT NULL AND time_period_start IS NOT NULL
    GROUP BY ou, year, month, key_no
)
SELECT ou, year, month, count(*) AS key_count, count(*) FILTER (lowest < highest) AS contested_keys,
       sum(lowest::DECIMAL(30, 10))::DOUBLE AS lowest_cost,
       sum(published::DECIMAL(30, 10))::DOUBLE AS published_cost,
       sum(highest::DECIMAL(30, 10))::DOUBLE AS highest_cost
FROM keys
GROUP BY ALL
