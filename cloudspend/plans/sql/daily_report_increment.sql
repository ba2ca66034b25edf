WITH everything AS {{union_account_feeds}}
SELECT * FROM (WITH cost_records AS (SELECT * FROM everything) SELECT * FROM {{daily_by_service}})
