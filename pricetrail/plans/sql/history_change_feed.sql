WITH steps AS {{plans/version_steps}}
SELECT sk,
       CASE WHEN old IS NULL THEN 'new'
            WHEN old.effective_to < effective_from THEN 'returned'
            WHEN old.currency_code_foreign <> currency_code_foreign THEN 'currency'
            WHEN old.price_foreign <> price_foreign THEN 'price'
            WHEN old.ex_rate <> ex_rate OR old.price_rub <> price_rub THEN 'rate'
            ELSE 'repeat' END AS event,
       car_sk, effective_from AS event_time, old.price_rub AS old_rub, price_rub AS new_rub
FROM steps
UNION ALL
SELECT sk, 'removed', car_sk, effective_to, price_rub, NULL
FROM steps WHERE effective_to IS NOT NULL AND (next_start IS NULL OR next_start > effective_to)
