WITH records AS (
    SELECT *, first(amount) OVER (PARTITION BY key_no ORDER BY place) AS clean_amount,
           (make_timestamp(epoch_us(ingested_at))::DATE - time_period_start)::INT AS delay
    FROM {{ranked_records}}
    WHERE account_id IS NOT NULL AND time_period_start IS NOT NULL
    QUALIFY clean_amount >= 0
), milestones AS (
    SELECT ou, key_no, 'first_seen' AS milestone, min(delay) AS delay_days FROM records GROUP BY ALL
    UNION ALL
    SELECT ou, key_no, 'final_seen', min(delay) FROM records
    WHERE amount = clean_amount GROUP BY ALL
)
SELECT DISTINCT ou, milestone, delay_days,
       count(*) OVER (PARTITION BY ou, milestone, delay_days) AS key_count,
       cume_dist() OVER (PARTITION BY ou, milestone ORDER BY delay_days) AS cumulative_share
FROM milestones
