WITH offers AS (
    SELECT mark, model, price_rub::DOUBLE AS price,
           (year(effective_from) - year_of_manufacture)::INT AS age
    FROM fact_cars JOIN dim_cars USING (car_sk)
    QUALIFY row_number() OVER (PARTITION BY car_sk ORDER BY effective_from, sk) = 1
)
SELECT mark, model, count(*) AS n_cars, min(age) AS min_age, max(age) AS max_age,
       exp(regr_slope(ln(price), age)) AS yearly_factor, exp(avg(ln(price))) AS typical_price
FROM offers WHERE price > 0 GROUP BY ALL HAVING count(DISTINCT age) > 1
