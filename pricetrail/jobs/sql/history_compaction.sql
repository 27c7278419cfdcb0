WITH marked AS (
    SELECT *, row_number() OVER car AS place,
           sum(if(old.effective_to = effective_from AND old.price_foreign = price_foreign
                  AND old.currency_code_foreign = currency_code_foreign, 0, 1)) OVER car AS run
    FROM {{plans/version_steps}}
    WINDOW car AS (PARTITION BY car_sk ORDER BY effective_from, sk)
)
SELECT first(sk ORDER BY place) AS sk, car_sk, price_foreign, currency_code_foreign,
       min(effective_from) AS effective_from, last(effective_to ORDER BY place) AS effective_to,
       last(is_current ORDER BY place) AS is_current,
       first(source_filename ORDER BY place) AS source_filename,
       count(*) AS n_versions, min(price_rub) AS min_price, max(price_rub) AS max_price
FROM marked GROUP BY car_sk, run, price_foreign, currency_code_foreign
