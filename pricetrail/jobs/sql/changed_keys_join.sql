SELECT * FROM fact_cars WHERE sk IN (SELECT sk FROM {{jobs/change_predicate}} WHERE differs)
