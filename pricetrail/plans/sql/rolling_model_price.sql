SELECT DISTINCT mark, model, effective_from::DATE AS price_date, count(*) OVER period AS n_versions,
       (sum(price_rub) OVER period)::DOUBLE / count(*) OVER period AS avg_price,
       min(price_rub) OVER period AS min_price, max(price_rub) OVER period AS max_price
FROM fact_cars JOIN dim_cars USING (car_sk)
WINDOW period AS (PARTITION BY mark, model ORDER BY effective_from::DATE
                  RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
