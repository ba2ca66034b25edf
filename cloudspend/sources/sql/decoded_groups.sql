-- Each group of each period of each good page, with all that is read from it.
WITH periods AS (
    SELECT account_id, fetched_at, page_no,
           unnest(json_extract(response, '$.ResultsByTime[*]')) AS period
    FROM {{judged_pages}}
), members AS (
    SELECT account_id, fetched_at, page_no,
           period ->> '$.TimePeriod.Start' AS time_period_start,
           period ->> '$.TimePeriod.End' AS time_period_end,
           CASE WHEN (period ->> '$.Estimated') = 'true' THEN 'True' ELSE 'False' END AS estimated,
           unnest(json_extract(period, '$.Groups[*]')) AS member
    FROM periods
)
SELECT *,
       member ->> '$.Keys[0]' AS service,
       member ->> '$.Keys[1]' AS region,
       member ->> '$.Keys[2]' AS usage_type,
       member ->> '$.Keys[3]' AS linked_account,
       member ->> '$.Metrics.UnblendedCost.Unit' AS unit,
       member ->> '$.Metrics.UnblendedCost.Amount' AS amount_text,
       CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(amount_text AS DOUBLE))
            THEN TRY_CAST(amount_text AS DOUBLE) END AS amount
FROM members
