SELECT (SELECT coalesce(max(sk), 0) FROM fact_cars) + row_number() OVER (ORDER BY car_sk) AS sk, *
FROM {{jobs/scd2_open_versions}}
