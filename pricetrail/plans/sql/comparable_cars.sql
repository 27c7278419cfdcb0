WITH on_sale AS (
    SELECT car_sk, mark, model, year_of_manufacture, last(price_rub ORDER BY sk) AS price_rub
    FROM fact_cars JOIN dim_cars USING (car_sk) WHERE is_current GROUP BY ALL
)
SELECT a.car_sk,
       (row_number() OVER (PARTITION BY a.car_sk
                           ORDER BY abs(a.price_rub - b.price_rub), b.car_sk))::INT AS place,
       b.car_sk AS other_car_sk, a.price_rub, b.price_rub AS other_price,
       abs(a.price_rub - b.price_rub) AS price_gap
FROM on_sale a JOIN on_sale b USING (mark, model, year_of_manufacture)
WHERE a.car_sk <> b.car_sk
QUALIFY place <= 3
