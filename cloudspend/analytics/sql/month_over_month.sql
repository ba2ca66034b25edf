WITH monthly AS (
    SELECT ou, account_id, service, year * 12 + month - 1 AS month_no,
           sum(amount::DECIMAL(30, 10)) AS cost
    FROM {{silver_records}}
    GROUP BY ALL
), paired AS (
    SELECT coalesce(this.ou, prior.ou) AS ou,
           coalesce(this.account_id, prior.account_id) AS account_id,
           coalesce(this.service, prior.service) AS service,
           coalesce(this.month_no, prior.month_no + 1) AS month_no,
           coalesce(this.cost, 0) AS cost, coalesce(prior.cost, 0) AS previous,
           CASE WHEN prior.ou IS NULL THEN 'new' WHEN this.ou IS NULL THEN 'stopped'
                ELSE 'continuing' END AS movement
    FROM monthly AS this FULL JOIN monthly AS prior
      ON this.ou = prior.ou AND this.account_id = prior.account_id
     AND this.service IS NOT DISTINCT FROM prior.service AND this.month_no = prior.month_no + 1
)
SELECT ou, account_id, service, (month_no // 12)::INT AS year,
       (month_no - year * 12 + 1)::INT AS month,
       cost::DOUBLE AS total_cost_usd, previous::DOUBLE AS previous_cost,
       (cost - previous)::DOUBLE AS cost_change,
       cost_change / nullif(previous_cost, 0) AS change_ratio, movement
FROM paired
WHERE month_no <= (SELECT max(month_no) FROM monthly)
