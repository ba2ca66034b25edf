SELECT account_id, page_no, time_period_start, estimated, fetched_at AS ingested_at
FROM {{decoded_groups}}
