SELECT sk, effective_from, date_trunc('month', effective_from)::TIMESTAMP AS month FROM fact_cars
