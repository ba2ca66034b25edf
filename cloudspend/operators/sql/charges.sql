-- The lines that count as spend.
SELECT * FROM {{single_lines}} WHERE usage_ts IS NOT NULL AND amount >= 0
