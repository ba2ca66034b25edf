WITH registry AS {{account_registry}},
accounts AS (
    SELECT account_id, org.ou AS org_ou, org.status AS org_status,
           (SELECT count(*) FROM registry WHERE registry.account_id = known.account_id)
               AS registered_ous,
           (SELECT max(ingested_at) FROM cost_records AS raw
            WHERE known.account_id IN (raw.account_id, raw.linked_account)) AS last_ingested_at
    FROM (SELECT account_id FROM org_accounts UNION SELECT account_id FROM registry) AS known
    LEFT JOIN org_accounts AS org USING (account_id)
), aged AS (
    SELECT *,
           coalesce(epoch_us(last_ingested_at) >= epoch_us(TIMESTAMP '2024-04-10'), false) AS fresh
    FROM accounts
)
SELECT * EXCLUDE (fresh),
       CASE WHEN account_id NOT IN (SELECT account_id FROM org_accounts) THEN 'unknown'
            WHEN registered_ous = 0 AND fresh THEN 'via_payer'
            WHEN registered_ous = 0 THEN 'uncovered'
            WHEN NOT fresh THEN 'stale'
            WHEN org_ou IS NULL OR EXISTS (
                SELECT 1 FROM registry
                WHERE registry.account_id = aged.account_id AND registry.ou <> org_ou)
                THEN 'misfiled'
            ELSE 'ok' END AS finding
FROM aged
