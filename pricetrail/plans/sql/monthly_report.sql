SELECT car_sk, mark, model, year_of_manufacture,
       date_trunc('month', effective_from)::TIMESTAMP AS month,
       sum(price_rub)::DOUBLE / count(*) AS avg_price, min(price_rub) AS min_price,
       max(price_rub) AS max_price, max(price_rub) - min(price_rub) AS price_range
FROM fact_cars JOIN dim_cars USING (car_sk)
GROUP BY ALL
