WITH records AS (
    SELECT ou, account_id, cost_date, year, month, service, region, usage_type, linked_account,
           sum(amount::DECIMAL(30, 10))::DOUBLE AS amount
    FROM {{single_lines}}
    GROUP BY ALL
)
SELECT ou, year, month, sum(amount) AS total_cost_usd,
       count(DISTINCT account_id) AS account_count, count(DISTINCT service) AS service_count
FROM records
WHERE cost_date IS NOT NULL AND amount >= 0
GROUP BY ALL
