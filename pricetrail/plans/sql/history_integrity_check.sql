SELECT sk, 'flag_mismatch' AS violation, car_sk FROM fact_cars WHERE is_current <> (effective_to IS NULL)
UNION ALL
SELECT sk, 'empty_interval', car_sk FROM fact_cars WHERE effective_to <= effective_from
UNION ALL
SELECT sk, 'wrong_rub', car_sk FROM fact_cars WHERE price_rub <> price_foreign::DECIMAL(28, 2) * ex_rate
UNION ALL
SELECT sk, 'several_current', car_sk FROM fact_cars v
WHERE is_current AND EXISTS (FROM fact_cars o WHERE o.car_sk = v.car_sk AND o.sk <> v.sk AND o.is_current)
UNION ALL
SELECT sk, 'overlap', car_sk FROM fact_cars v
WHERE EXISTS (FROM fact_cars o WHERE o.car_sk = v.car_sk AND o.sk <> v.sk
              AND greatest(o.effective_from, v.effective_from)
                  < least(o.effective_to, v.effective_to, TIMESTAMP 'infinity'))
