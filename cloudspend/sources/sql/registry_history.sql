WITH usable AS (
    SELECT * FROM {{registry_documents}}
    WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY deployment_id, applied_at ORDER BY version_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY deployment_id ORDER BY applied_at) AS step
    FROM usable
), listings AS (
    SELECT *,
           step - row_number() OVER (PARTITION BY deployment_id, ou, account_id ORDER BY step)
               AS run
    FROM (SELECT deployment_id, applied_at, step, unnest(entries, recursive := true) FROM numbered)
), runs AS (
    SELECT deployment_id, ou, account_id, min(applied_at) AS valid_from, max(step) + 1 AS step
    FROM listings
    GROUP BY deployment_id, ou, account_id, run
)
SELECT deployment_id, ou, account_id, valid_from, numbered.applied_at AS valid_to
FROM runs LEFT JOIN numbered USING (deployment_id, step)
