SELECT * FROM cost_records
UNION ALL BY NAME
SELECT * FROM {{bronze_records}}
