-- The typed records, numbered within their cost key. The first is the one that survives.
SELECT *,
       dense_rank() OVER (
           ORDER BY ou, account_id, time_period_start, service, region, usage_type, linked_account
       ) AS key_no,
       row_number() OVER (
           PARTITION BY ou, account_id, time_period_start, service, region, usage_type,
                        linked_account
           ORDER BY ingested_at DESC, amount DESC NULLS LAST, time_period_end DESC NULLS LAST,
                    unit DESC NULLS LAST, estimated DESC NULLS LAST
       ) AS place
FROM {{calendar_columns}}
