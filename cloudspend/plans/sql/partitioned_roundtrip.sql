SELECT ou, account_id, count(*) AS row_count, sum(amount::DECIMAL(30, 10))::DOUBLE AS total_amount,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM cost_records
GROUP BY ALL
