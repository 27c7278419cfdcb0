SELECT car_sk, sk, mark, model, year_of_manufacture, price_foreign, currency_code_foreign,
       price_rub, effective_from
FROM fact_cars LEFT JOIN dim_cars USING (car_sk)
WHERE effective_from <= '2024-01-15 12:00:00'
  AND coalesce(effective_to, 'infinity') > '2024-01-15 12:00:00'
QUALIFY row_number() OVER (PARTITION BY car_sk ORDER BY effective_from DESC, sk DESC) = 1
