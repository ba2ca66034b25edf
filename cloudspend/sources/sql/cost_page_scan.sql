WITH saved AS (
    SELECT DISTINCT account_id, fetched_at, page_no, good, group_count FROM {{judged_pages}}
), requested AS (
    SELECT *, true AS asked FROM {{requested_pages}}
)
SELECT account_id, fetched_at,
       count(*) FILTER (asked AND good) AS pages_read,
       coalesce(sum(group_count) FILTER (asked), 0)::BIGINT AS groups_read,
       count(*) FILTER (asked IS NULL) AS stray_pages,
       arg_max(CASE WHEN good THEN 'complete' WHEN NOT good THEN 'error' ELSE 'cut_off' END,
               page_no) FILTER (asked) AS outcome
FROM saved FULL JOIN requested USING (account_id, fetched_at, page_no)
GROUP BY ALL
