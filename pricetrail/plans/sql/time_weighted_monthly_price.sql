WITH months AS (
    SELECT max(effective_from) AS horizon,
           unnest(generate_series(date_trunc('month', min(effective_from))::TIMESTAMP,
                                  max(effective_from), INTERVAL 1 MONTH)) AS month
    FROM fact_cars
), weighed AS (
    SELECT car_sk, month, price_rub,
           epoch_us(least(effective_to, horizon, month + INTERVAL 1 MONTH))
               - epoch_us(greatest(effective_from, month)) AS weight
    FROM fact_cars JOIN months ON effective_from < month + INTERVAL 1 MONTH
)
SELECT car_sk, month, count(*) AS n_versions, sum(weight) / 86400e6 AS held_days,
       sum(weight * price_rub::DOUBLE) / sum(weight) AS weighted_price
FROM weighed WHERE weight > 0 GROUP BY ALL
