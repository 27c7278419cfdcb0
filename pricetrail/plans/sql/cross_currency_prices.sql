WITH dated AS (
    SELECT *, effective_from::DATE - greatest(isodow(effective_from) - 5, 0)::INT AS business_date,
           (SELECT max(rate_date) FROM rate_archive WHERE rate_date <= business_date) AS rate_date
    FROM fact_cars
)
SELECT sk, car_sk, price_rub, rate_date, unit_rate AS target_rate,
       price_rub::DOUBLE / nullif(unit_rate, 0)::DOUBLE AS target_price
FROM dated LEFT JOIN (FROM rate_archive WHERE currency = 'USD') USING (rate_date)
