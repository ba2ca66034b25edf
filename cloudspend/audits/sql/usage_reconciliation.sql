WITH lines AS (
    SELECT account_id, linked_account, cost_date, service, amount::DECIMAL(30, 10) AS summed
    FROM {{single_lines}}
    WHERE year = 2024 AND month = 3 AND amount IS NOT NULL AND linked_account IS NOT NULL
), pulls AS (
    SELECT account_id, linked_account, time_period_start AS cost_date, service,
           amount::DECIMAL(30, 10) AS pulled
    FROM {{silver_records}} SEMI JOIN lines USING (account_id, linked_account)
    WHERE year = 2024 AND month = 3
)
SELECT account_id, linked_account, cost_date, service,
       sum(pulled)::DOUBLE AS pulled_cost, sum(summed)::DOUBLE AS line_cost,
       CASE WHEN count(summed) = 0 THEN 'only_pulled'
            WHEN count(pulled) = 0 THEN 'only_lines'
            WHEN abs(sum(pulled) - sum(summed)) <= 0.01 THEN 'match'
            ELSE 'differs' END AS status
FROM (SELECT * FROM lines UNION ALL BY NAME SELECT * FROM pulls)
GROUP BY ALL
