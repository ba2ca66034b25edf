WITH calendar AS (
    SELECT unnest(range(DATE '2024-02-01', DATE '2024-04-15', INTERVAL 1 DAY))::DATE AS cost_date
), demand AS (
    SELECT commitment_id, cost_date, sum(amount::DECIMAL(30, 10)) AS wanted
    FROM {{charges}}
    GROUP BY ALL
), days AS (
    SELECT commitment_id, account_id, kind, cost_date, daily_amount::DECIMAL(30, 10) AS paid,
           least(coalesce(wanted, 0), paid) AS used
    FROM commitments
    JOIN calendar ON cost_date >= start_date AND cost_date < end_date
    LEFT JOIN demand USING (commitment_id, cost_date)
)
SELECT commitment_id, year(cost_date)::INT AS year, month(cost_date)::INT AS month, account_id,
       kind, count(*)::INT AS active_days, sum(paid)::DOUBLE AS committed_amount,
       sum(used)::DOUBLE AS used_amount, sum(paid - used)::DOUBLE AS unused_amount,
       sum(used)::DOUBLE / nullif(sum(paid), 0)::DOUBLE AS utilization
FROM days
GROUP BY ALL
