SELECT currency AS currency_code_foreign, count(*) AS n_cars, sum(rub) AS total_rub
FROM {{jobs/rate_lookup_join}} GROUP BY ALL
