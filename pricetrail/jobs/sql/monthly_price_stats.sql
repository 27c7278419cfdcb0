SELECT car_sk, date_trunc('month', effective_from)::TIMESTAMP AS month,
       sum(price_rub)::DOUBLE / count(*) AS avg_price, min(price_rub) AS min_price,
       max(price_rub) AS max_price
FROM fact_cars GROUP BY ALL
