WITH leavers AS (
    SELECT account_id FROM {{registry_history}} ANTI JOIN org_accounts USING (account_id)
    GROUP BY ALL HAVING count(valid_to) = count(*)
), judged AS (
    SELECT *,
           (account_id IN (FROM leavers) OR linked_account IN (FROM leavers)) IS TRUE AS goes,
           coalesce(amount >= 0, false) AND account_id IS NOT NULL AND year IS NOT NULL AS valid
    FROM {{ranked_records}}
)
SELECT ou, account_id, count(*) FILTER (goes) AS handed_over_rows,
       count(*) FILTER (NOT goes) AS bronze_rows,
       count(*) FILTER (NOT goes AND place = 1 AND valid) AS silver_rows,
       count(*) FILTER (NOT goes AND place = 1 AND NOT valid) AS quarantine_rows,
       coalesce(sum(amount) FILTER (NOT goes AND place = 1 AND valid), 0) AS total_cost_usd
FROM judged
GROUP BY ALL
