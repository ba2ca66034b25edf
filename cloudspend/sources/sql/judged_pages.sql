-- Each saved page, with its body as "response" if the page is good.
-- DuckDB's json_valid accepts trailing commas and NaN, which are looked for outside of strings.
WITH checked AS (
    SELECT *,
           CASE WHEN error IS NULL
                 AND json_valid(body)
                 AND regexp_matches(body, '^\s*\{')
                 AND NOT regexp_matches(
                     regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                     '(?i),\s*[}\]]|nan|inf')
                THEN body END AS response
    FROM cost_pages
)
SELECT account_id, fetched_at, page_no, error, response,
       response IS NOT NULL AS good,
       coalesce((response ->> '$.NextPageToken') <> '', false) AS continues,
       coalesce(len(json_extract(response, '$.ResultsByTime[*].Groups[*]')), 0) AS group_count
FROM checked
