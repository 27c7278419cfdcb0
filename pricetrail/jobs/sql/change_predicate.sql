SELECT sk, car_sk,
       CASE WHEN id IS NOT NULL THEN price <> price_foreign OR currency <> currency_code_foreign
           OR rub IS DISTINCT FROM price_rub OR s.ex_rate IS DISTINCT FROM v.ex_rate END AS differs
FROM fact_cars v LEFT JOIN {{jobs/rate_lookup_join}} s ON id = car_sk WHERE is_current
