SELECT *, lag(fact_cars) OVER car AS old, lead(effective_from) OVER car AS next_start
FROM fact_cars
WINDOW car AS (PARTITION BY car_sk ORDER BY effective_from, sk)
