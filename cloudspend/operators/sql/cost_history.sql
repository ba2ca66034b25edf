WITH pulls AS (
    SELECT * FROM {{ranked_records}}
    WHERE account_id IS NOT NULL AND time_period_start IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY key_no, ingested_at)
), openers AS (
    SELECT * FROM pulls
    WINDOW in_time AS (PARTITION BY key_no ORDER BY ingested_at)
    QUALIFY row_number() OVER in_time = 1
         OR amount IS DISTINCT FROM lag(amount) OVER in_time
         OR estimated IS DISTINCT FROM lag(estimated) OVER in_time
)
SELECT ou, account_id, time_period_start, service, region, usage_type, linked_account,
       (row_number() OVER in_time)::INT AS version_no, amount, estimated,
       ingested_at AS valid_from, lead(ingested_at) OVER in_time AS valid_to
FROM openers
WINDOW in_time AS (PARTITION BY key_no ORDER BY ingested_at)
