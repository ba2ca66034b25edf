SELECT * FROM {{monthly_by_ou}}
