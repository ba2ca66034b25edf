SELECT account_id, fetched_at, page_no, time_period_start, time_period_end,
       to_json(from_json(member, '{
           "Keys": ["VARCHAR"],
           "Metrics": {"UnblendedCost": {"Amount": "VARCHAR", "Unit": "VARCHAR"} }
       }'))::VARCHAR AS group_json
FROM {{decoded_groups}}
