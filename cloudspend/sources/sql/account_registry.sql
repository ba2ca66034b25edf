WITH in_force AS (
    SELECT * FROM {{registry_documents}}
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id ORDER BY applied_at DESC, version_id DESC) = 1
)
SELECT ou, account_id, min(role_arn) AS role_arn
FROM (SELECT unnest(entries, recursive := true) FROM in_force WHERE well_formed)
GROUP BY ALL
