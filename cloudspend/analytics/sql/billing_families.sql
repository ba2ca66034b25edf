WITH RECURSIVE silver AS {{silver_records}},
ties AS (
    SELECT * FROM (
        SELECT account_id AS one, linked_account AS other FROM silver
        UNION
        SELECT linked_account, account_id FROM silver)
), reached AS (
    SELECT one AS account_id, one AS relative FROM ties WHERE one IS NOT NULL
    UNION
    SELECT account_id, other FROM reached JOIN ties ON relative = one WHERE other IS NOT NULL
), accounts AS (
    SELECT account_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
), costs AS (
    SELECT family_id, sum(amount) AS family_cost
    FROM silver JOIN accounts USING (account_id)
    GROUP BY ALL
)
SELECT account_id, family_id, family_size, family_cost FROM accounts JOIN costs USING (family_id)
