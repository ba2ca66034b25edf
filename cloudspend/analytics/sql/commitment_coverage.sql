WITH costs AS (
    SELECT ou, charged.service, year, month,
           sum(CASE WHEN kind = 'reservation' THEN amount ELSE 0 END) AS reserved_cost,
           sum(CASE WHEN kind = 'savings_plan' THEN amount ELSE 0 END) AS savings_plan_cost,
           sum(CASE WHEN kind IN ('reservation', 'savings_plan') THEN 0 ELSE amount END)
               AS on_demand_cost
    FROM {{charges}} AS charged LEFT JOIN commitments USING (commitment_id)
    GROUP BY ALL
)
SELECT *, (reserved_cost + savings_plan_cost)
          / nullif(reserved_cost + savings_plan_cost + on_demand_cost, 0) AS coverage
FROM costs
