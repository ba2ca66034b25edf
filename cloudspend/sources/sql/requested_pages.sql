-- The page numbers that following the tokens of each fetch asks for.
WITH RECURSIVE saved AS (
    SELECT DISTINCT account_id, fetched_at, page_no, continues FROM {{judged_pages}}
), requested AS (
    SELECT DISTINCT account_id, fetched_at, 1 AS page_no FROM saved
    UNION ALL
    SELECT account_id, fetched_at, page_no + 1
    FROM requested JOIN saved USING (account_id, fetched_at, page_no)
    WHERE continues
)
SELECT * FROM requested
