WITH once AS (SELECT DISTINCT * FROM cost_pages)
SELECT * FROM (
    WITH cost_pages AS (SELECT * FROM once)
    SELECT account_id, fetched_at, page_no,
           CASE WHEN error IS NULL THEN 'malformed_body' ELSE 'fetch_error' END AS reason,
           1::BIGINT AS occurrences, error
    FROM {{judged_pages}}
    WHERE NOT good
    UNION ALL
    SELECT account_id, fetched_at, page_no, 'bad_amount', count(*), NULL
    FROM {{decoded_groups}}
    WHERE amount IS NULL
    GROUP BY ALL
    UNION ALL
    SELECT account_id, fetched_at, page_no, 'bad_period', count(*), NULL
    FROM {{decoded_groups}}
    WHERE (length(time_period_start) = 10
           AND TRY_CAST(time_period_start AS DATE)::VARCHAR = time_period_start) IS NOT TRUE
    GROUP BY ALL
)
