SELECT * RENAME (id AS car_sk, currency AS currency_code_foreign, price AS price_foreign)
FROM snapshot_rows
