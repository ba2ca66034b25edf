SELECT account_id, fetched_at, page_no, time_period_start,
       len(from_json(member -> '$.Keys', '["VARCHAR"]'))::INT AS key_count,
       service, region, usage_type, linked_account
FROM {{decoded_groups}}
