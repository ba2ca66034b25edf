WITH copies AS (
    SELECT *, row_number() OVER (charge ORDER BY amount DESC) AS place
    FROM {{silver_records}}
    WHERE linked_account IS NOT NULL
    WINDOW charge AS (PARTITION BY linked_account, time_period_start, service, region, usage_type)
    QUALIFY count(*) OVER charge > 1
)
SELECT linked_account, year, month,
       count(*) FILTER (place = 1) AS doubled_charges,
       count(DISTINCT (ou, account_id)) AS entry_count,
       sum(amount::DECIMAL(30, 10))::DOUBLE AS reported_cost,
       (sum(amount::DECIMAL(30, 10)) FILTER (place > 1))::DOUBLE AS excess_cost
FROM copies
GROUP BY ALL
