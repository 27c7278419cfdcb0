SELECT * FROM fact_cars WHERE is_current AND car_sk NOT IN (SELECT id FROM cars)
