SELECT * FROM {{silver_records}}
