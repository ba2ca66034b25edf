-- The clean table with each charge of a linked account once.
SELECT * FROM {{silver_records}}
QUALIFY linked_account IS NULL OR row_number() OVER (
    PARTITION BY linked_account, time_period_start, service, region, usage_type
    ORDER BY ingested_at DESC, amount DESC) = 1
