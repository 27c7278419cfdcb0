WITH offered AS (
    SELECT id AS car_sk, * FROM {{plans/priced_rows}}
    WHERE id IS NOT NULL AND source_filename = (SELECT file_name FROM {{sources/newest_file}})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY price DESC NULLS LAST,
                               currency DESC NULLS LAST, ex_rate DESC NULLS LAST) = 1
), kept AS (
    FROM fact_cars WHERE is_current QUALIFY sk = max(sk) OVER (PARTITION BY car_sk)
)
SELECT car_sk,
       CASE WHEN id IS NULL THEN 'removed'
            WHEN id NOT IN (SELECT car_sk FROM fact_cars) THEN 'new'
            WHEN sk IS NULL THEN 'returned'
            WHEN currency IS DISTINCT FROM currency_code_foreign THEN 'currency'
            WHEN price IS DISTINCT FROM price_foreign THEN 'price'
            WHEN offered.ex_rate IS DISTINCT FROM kept.ex_rate OR rub IS DISTINCT FROM price_rub
                THEN 'rate'
            ELSE 'unchanged' END AS change_kind,
       price_rub AS old_rub, rub AS new_rub
FROM offered FULL JOIN kept USING (car_sk)
