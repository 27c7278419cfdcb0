SELECT sk, car_sk, mark, model, engine_volume, year_of_manufacture, price_foreign,
       currency_code_foreign, ex_rate, price_rub, effective_from
FROM fact_cars JOIN dim_cars USING (car_sk) WHERE is_current
