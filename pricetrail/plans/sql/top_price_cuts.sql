WITH cuts AS (
    SELECT mark, date_trunc('month', effective_from)::TIMESTAMP AS month, sk, car_sk,
           currency_code_foreign, old.price_foreign AS old_price, price_foreign AS new_price,
           (old.price_foreign::DECIMAL(28, 2) - price_foreign) * ex_rate AS cut_rub
    FROM {{plans/version_steps}} JOIN dim_cars USING (car_sk)
    WHERE old.currency_code_foreign = currency_code_foreign AND old.price_foreign > price_foreign
)
SELECT mark, month,
       (row_number() OVER (PARTITION BY mark, month ORDER BY cut_rub DESC, sk))::INT AS place,
       * EXCLUDE (mark, month)
FROM cuts QUALIFY place <= 10
