-- The raw records with their period bounds as dates. A real date prints as the text it came from.
SELECT *,
       CASE WHEN length(time_period_start) = 10
             AND TRY_CAST(time_period_start AS DATE)::VARCHAR = time_period_start
            THEN TRY_CAST(time_period_start AS DATE) END AS start_day,
       CASE WHEN length(time_period_end) = 10
             AND TRY_CAST(time_period_end AS DATE)::VARCHAR = time_period_end
            THEN TRY_CAST(time_period_end AS DATE) END AS end_day
FROM cost_records
