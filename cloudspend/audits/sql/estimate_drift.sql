WITH settled AS (
    SELECT key_no, service, year, month,
           (first(amount ORDER BY ingested_at, amount DESC)
               FILTER (estimated = 'True'))::DECIMAL(30, 10) AS estimate,
           (first(amount ORDER BY ingested_at DESC, amount DESC)
               FILTER (estimated = 'False'))::DECIMAL(30, 10) AS settlement
    FROM {{ranked_records}}
    WHERE account_id IS NOT NULL AND time_period_start IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT service, year, month, count(*) AS key_count,
       count(*) FILTER (estimate <> settlement) AS changed_keys,
       sum(estimate)::DOUBLE AS estimated_total, sum(settlement)::DOUBLE AS final_total,
       sum(abs(settlement - estimate))::DOUBLE AS absolute_drift
FROM settled
WHERE estimate IS NOT NULL AND settlement IS NOT NULL
GROUP BY ALL
