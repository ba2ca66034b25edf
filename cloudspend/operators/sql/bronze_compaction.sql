SELECT * EXCLUDE (ingested_at),
       max(ingested_at) AS ingested_at, min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM cost_records
GROUP BY ALL
