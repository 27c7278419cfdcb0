SELECT sk, effective_from,
       effective_from::DATE - greatest(isodow(effective_from) - 5, 0)::INT AS business_date
FROM fact_cars
