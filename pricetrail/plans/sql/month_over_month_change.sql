WITH months AS (
    SELECT car_sk, date_trunc('month', effective_from)::TIMESTAMP AS month,
           first(price_rub ORDER BY effective_from, sk) AS open_price,
           last(price_rub ORDER BY effective_from, sk) AS close_price
    FROM fact_cars GROUP BY ALL
)
SELECT m.*, p.close_price AS previous_close, m.close_price - p.close_price AS rub_change,
       m.close_price::DOUBLE / nullif(p.close_price, 0)::DOUBLE AS change_ratio
FROM months m LEFT JOIN months p ON p.car_sk = m.car_sk AND p.month + INTERVAL 1 MONTH = m.month
