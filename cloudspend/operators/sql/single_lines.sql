-- Each usage line once, with its UTC day and its cost center.
SELECT *,
       make_timestamp(epoch_us(usage_ts))::DATE AS cost_date,
       year(cost_date)::INT AS year,
       month(cost_date)::INT AS month,
       [tag.value FOR tag IN tags IF tag.key = 'CostCenter' AND tag.value <> ''][1] AS cost_center
FROM usage_lines
QUALIFY row_number() OVER (PARTITION BY line_id) = 1
