SELECT ou, account_id, make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date,
       count(*) AS delivered_rows, min(usage_ts) AS oldest_usage_ts,
       max(usage_ts) AS newest_usage_ts,
       max(epoch_us(delivered_at) - epoch_us(usage_ts)) / 3600e6 AS longest_delay_hours
FROM usage_lines
GROUP BY ALL
