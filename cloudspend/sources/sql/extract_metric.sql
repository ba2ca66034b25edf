SELECT account_id, fetched_at, page_no, time_period_start, amount_text, amount, unit
FROM {{decoded_groups}}
