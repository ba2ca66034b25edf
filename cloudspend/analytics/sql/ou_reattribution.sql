WITH memberships AS {{registry_history}},
kept AS (
    SELECT * FROM {{silver_records}}
    QUALIFY row_number() OVER (
        PARTITION BY account_id, time_period_start, service, region, usage_type, linked_account
        ORDER BY ingested_at DESC, amount DESC) = 1
), attributed AS (
    SELECT account_id, year, month, amount,
           (SELECT first(listed.ou ORDER BY valid_from DESC, listed.ou)
            FROM memberships AS listed
            WHERE listed.account_id = kept.account_id
              AND epoch_us(valid_from) <= epoch_us(time_period_start::TIMESTAMP)
              AND (valid_to IS NULL OR epoch_us(time_period_start::TIMESTAMP) < epoch_us(valid_to))
           ) AS ou
    FROM kept
)
SELECT ou, year, month, sum(amount) AS total_cost_usd, count(DISTINCT account_id) AS account_count
FROM attributed
GROUP BY ALL
