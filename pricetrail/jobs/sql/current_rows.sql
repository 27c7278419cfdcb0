SELECT * FROM fact_cars WHERE is_current
