WITH dated AS (
    SELECT *, try_cast(regexp_extract(source_filename, '^cars-(\d{4}-\d\d-\d\d)', 1) AS DATE) AS day,
           (SELECT max(rate_date) FROM rate_archive
            WHERE rate_date <= day - greatest(isodow(day) - 5, 0)::INT) AS rate_date,
           currency_code_foreign AS currency
    FROM fact_cars
), priced AS (
    SELECT *, try_cast(price_foreign::DECIMAL(28, 2) * unit_rate AS DECIMAL(28, 10)) AS rub
    FROM dated LEFT JOIN rate_archive USING (rate_date, currency)
)
SELECT sk, car_sk, if(rub IS NULL, ex_rate, unit_rate) AS ex_rate, coalesce(rub, price_rub) AS price_rub,
       coalesce(rub, price_rub) - price_rub AS rub_change,
       CASE WHEN rub IS NULL THEN 'no_rate'
            WHEN rub = price_rub AND unit_rate = ex_rate THEN 'confirmed' ELSE 'restated' END AS status
FROM priced
