SELECT * EXCLUDE (car_sk) FROM {{plans/monthly_report}} ORDER BY car_sk, month
