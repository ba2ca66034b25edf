SELECT * FROM {{bronze_records}}
