-- The records of the saved pages, with their start as a date where it is one.
WITH cost_records AS {{bronze_records}}
SELECT * EXCLUDE (end_day) FROM {{raw_days}}
