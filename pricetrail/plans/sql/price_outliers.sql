WITH versions AS (SELECT sk, car_sk, mark, model, price_rub FROM fact_cars JOIN dim_cars USING (car_sk)),
medians AS (
    SELECT mark, model, list(price_rub ORDER BY price_rub)[(count(*) + 1) // 2] AS median_price
    FROM versions WHERE price_rub > 0 GROUP BY mark, model
)
SELECT versions.*, median_price,
       CASE WHEN price_rub > 4 * median_price THEN 'high'
            WHEN 4 * price_rub < median_price THEN 'low' END AS side
FROM versions JOIN medians USING (mark, model) WHERE side IS NOT NULL
