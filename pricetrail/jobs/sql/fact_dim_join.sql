SELECT sk, car_sk, mark, model, year_of_manufacture, price_rub, effective_from
FROM fact_cars JOIN dim_cars USING (car_sk)
