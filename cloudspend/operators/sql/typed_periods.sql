SELECT ou, account_id, start_day AS time_period_start, end_day AS time_period_end, service, region,
       usage_type, linked_account, amount, unit, estimated, ingested_at
FROM {{raw_days}}
