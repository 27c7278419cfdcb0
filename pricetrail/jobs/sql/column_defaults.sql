SELECT id AS car_sk, price AS price_foreign, currency AS currency_code_foreign, rub AS price_rub,
       ex_rate, 'cars-' || collected_at || '.csv' AS source_filename, collected_at AS effective_from,
       NULL::TIMESTAMP AS effective_to, true AS is_current, collected_at AS load_ts
FROM {{jobs/rate_lookup_join}}
