SELECT date_trunc('month', effective_from)::TIMESTAMP AS month, mark, model, year_of_manufacture,
       count(*) AS n_versions, count(DISTINCT car_sk) AS n_cars,
       sum(price_rub)::DOUBLE / count(*) AS avg_price, min(price_rub) AS min_price,
       max(price_rub) AS max_price, max(price_rub) - min(price_rub) AS price_range
FROM fact_cars JOIN dim_cars USING (car_sk)
GROUP BY month, CUBE (mark, model, year_of_manufacture)
