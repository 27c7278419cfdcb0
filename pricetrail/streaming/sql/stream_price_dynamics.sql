SELECT * FROM {{plans/monthly_report}}
