SELECT ou, account_id, time_period_start, time_period_end, service, region, usage_type,
       linked_account, amount, unit, estimated, fetched_at AS ingested_at
FROM {{decoded_groups}} JOIN {{account_registry}} USING (account_id)
