SELECT * EXCLUDE (car_sk), row_number() OVER (ORDER BY car_sk, month) AS line_no
FROM {{plans/monthly_report}}
