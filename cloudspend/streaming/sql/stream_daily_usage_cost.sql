SELECT ou, account_id, cost_date, service, sum(amount) AS total_cost_usd, count(*) AS line_count,
       coalesce(sum(amount) FILTER (late), 0) AS late_cost, count(*) FILTER (late) AS late_lines
FROM (
    SELECT *, epoch_us(delivered_at) - epoch_us(usage_ts) > epoch_us(INTERVAL 48 HOUR) AS late
    FROM {{charges}}
)
GROUP BY ALL
