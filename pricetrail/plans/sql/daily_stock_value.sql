WITH noons AS (
    SELECT unnest(generate_series(min(effective_from)::DATE, max(effective_from)::DATE,
                                  INTERVAL 1 DAY)) + INTERVAL 12 HOURS AS noon
    FROM fact_cars
), on_sale AS (
    SELECT noon::DATE AS stock_date, car_sk, price_rub
    FROM noons JOIN fact_cars ON effective_from <= noon AND coalesce(effective_to, 'infinity') > noon
    QUALIFY row_number() OVER (PARTITION BY noon, car_sk ORDER BY effective_from DESC, sk DESC) = 1
)
SELECT stock_date, mark, count(*) AS n_cars, sum(price_rub) AS total_rub
FROM on_sale JOIN dim_cars USING (car_sk) GROUP BY ALL
